SELECT
    s.station_id[1:2] AS country_code,
    countries.name AS country_name,
    strftime(obs_date, '%Y') AS obs_year,
    avg(obs_value) AS average_rainfall
FROM observations o
LEFT JOIN stations s ON s.station_id = o.station_id
LEFT JOIN countries ON countries.code = s.station_id[1:2]
WHERE element = 'PRCP'
GROUP BY ALL
