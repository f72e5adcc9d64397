SELECT
    station_id,
    obs_date,
    any_value(value) FILTER (element = 'PRCP') AS prcp,
    any_value(value) FILTER (element = 'SNOW') AS snow,
    any_value(value) FILTER (element = 'SNWD') AS snwd,
    any_value(value) FILTER (element = 'TMAX') AS tmax,
    any_value(value) FILTER (element = 'TMIN') AS tmin
FROM daily_values
JOIN core_elements USING (element)
GROUP BY station_id, obs_date
