SELECT
    listed.station_id[1:2] AS country_code,
    year(obs_date)::INTEGER AS obs_year,
    count(*) AS value_count,
    avg(obs_value) AS average_rainfall
FROM observations o
LEFT JOIN (SELECT DISTINCT station_id FROM stations) listed ON listed.station_id = o.station_id
WHERE element = 'PRCP' AND obs_value IS NOT NULL
GROUP BY ALL
