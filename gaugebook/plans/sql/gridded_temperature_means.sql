WITH site_means AS (
    SELECT station_id, year(obs_date)::INTEGER AS obs_year, element, avg(value) AS site_mean
    FROM daily_values
    WHERE element IN ('TMAX', 'TMIN')
    GROUP BY ALL
)
SELECT
    (floor(latitude / 5) * 5)::INTEGER AS cell_lat,
    (floor(longitude / 5) * 5)::INTEGER AS cell_lon,
    obs_year,
    element,
    count(*) AS station_count,
    avg(site_mean) AS mean_value
FROM site_means
JOIN sites USING (station_id)
GROUP BY ALL
