SELECT
    station_id[1:2] AS country_code,
    obs_date,
    count(*) FILTER (element = 'TMIN') AS tmin_stations,
    count(*) FILTER (element = 'TMAX') AS tmax_stations,
    avg(value) FILTER (element = 'TMIN') AS mean_tmin,
    avg(value) FILTER (element = 'TMAX') AS mean_tmax
FROM daily_values
WHERE element IN ('TMIN', 'TMAX') AND station_id IN (SELECT station_id FROM stations)
GROUP BY ALL
