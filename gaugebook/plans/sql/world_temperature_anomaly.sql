WITH months AS (
    SELECT station_id, date_trunc('month', obs_date)::DATE AS month_start, avg(value) AS mean_tmax
    FROM daily_values
    WHERE element = 'TMAX'
    GROUP BY ALL
    HAVING count(*) >= 10
),
anomalies AS (
    SELECT station_id, month_start, mean_tmax - avg(mean_tmax) OVER same_month AS anomaly
    FROM months
    WINDOW same_month AS (PARTITION BY station_id, month(month_start))
    QUALIFY count(*) OVER same_month >= 2
),
cells AS (
    SELECT
        month_start,
        least(floor(latitude / 5) * 5, 85) AS south,
        if(longitude = 180, -180, floor(longitude / 5) * 5) AS west,
        count(*) AS stations,
        avg(anomaly) AS anomaly
    FROM anomalies
    JOIN sites USING (station_id)
    GROUP BY ALL
),
zones AS (
    SELECT
        *,
        sin(radians(south + 5)) - sin(radians(south)) AS area,
        unnest(['world', if(south < 0, 'south', 'north')]) AS zone
    FROM cells
)
SELECT
    month_start,
    zone,
    sum(stations)::BIGINT AS station_count,
    count(*) AS cell_count,
    sum(area * anomaly) / sum(area) AS anomaly
FROM zones
GROUP BY month_start, zone
