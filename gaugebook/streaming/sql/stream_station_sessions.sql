WITH paused AS (
    SELECT *, issued_at > lag(issued_at) OVER in_time + INTERVAL 10 MINUTES AS after_pause
    FROM (SELECT DISTINCT update_id, station_id, issued_at FROM observation_updates WHERE station_id IS NOT NULL)
    WINDOW in_time AS (PARTITION BY station_id ORDER BY issued_at)
),
numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY station_id ORDER BY issued_at) AS session_no
    FROM paused
)
SELECT station_id, min(issued_at) AS session_start, max(issued_at) AS session_end, count(*) AS update_count
FROM numbered
GROUP BY station_id, session_no
