WITH reports AS (
    SELECT station_id, obs_date, lead(obs_date) OVER (PARTITION BY station_id ORDER BY obs_date) AS next_date
    FROM (SELECT DISTINCT station_id, obs_date FROM observations WHERE station_id IS NOT NULL AND obs_date IS NOT NULL)
)
SELECT
    station_id,
    obs_date + 1 AS gap_start,
    next_date - 1 AS gap_end,
    (next_date - obs_date - 1)::INTEGER AS missing_days
FROM reports
WHERE next_date - obs_date - 1 >= 7
