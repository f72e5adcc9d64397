WITH months AS (
    SELECT station_id, date_trunc('month', obs_date)::DATE AS month_start, avg(value) AS mean_tmax
    FROM daily_values
    WHERE element = 'TMAX'
    GROUP BY ALL
    HAVING count(*) >= 10
),
normals AS (
    SELECT station_id, month(month_start) AS obs_month, avg(mean_tmax) AS normal_tmax, count(*) AS normal_years
    FROM months
    GROUP BY ALL
)
SELECT months.*, normal_tmax, normal_years, mean_tmax - normal_tmax AS anomaly
FROM months
JOIN normals ON normals.station_id = months.station_id AND obs_month = month(month_start)
WHERE normal_years >= 2
