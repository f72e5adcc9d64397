SELECT
    station_id,
    year(obs_date)::INTEGER AS obs_year,
    count(*) FILTER (element = 'TMAX') AS tmax_days,
    count(*) FILTER (element = 'TMIN') AS tmin_days,
    count(*) FILTER (element = 'PRCP') AS prcp_days,
    if(tmax_days > 0, count(*) FILTER (element = 'TMAX' AND value > 250), NULL) AS summer_days,
    if(tmax_days > 0, count(*) FILTER (element = 'TMAX' AND value < 0), NULL) AS ice_days,
    if(tmin_days > 0, count(*) FILTER (element = 'TMIN' AND value > 200), NULL) AS tropical_nights,
    if(tmin_days > 0, count(*) FILTER (element = 'TMIN' AND value < 0), NULL) AS frost_days,
    if(prcp_days > 0, count(*) FILTER (element = 'PRCP' AND value >= 10), NULL) AS wet_days,
    if(prcp_days > 0, count(*) FILTER (element = 'PRCP' AND value >= 100), NULL) AS heavy_rain_days
FROM daily_values
WHERE element IN ('TMAX', 'TMIN', 'PRCP')
GROUP BY station_id, obs_year
