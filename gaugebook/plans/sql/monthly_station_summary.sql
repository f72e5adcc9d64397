SELECT
    station_id,
    date_trunc('month', obs_date)::DATE AS month_start,
    count(*) FILTER (element = 'TMAX') AS tmax_days,
    count(*) FILTER (element = 'TMIN') AS tmin_days,
    count(*) FILTER (element = 'PRCP') AS prcp_days,
    avg(value) FILTER (element = 'TMAX') AS mean_tmax,
    avg(value) FILTER (element = 'TMIN') AS mean_tmin,
    (sum(value) FILTER (element = 'PRCP'))::BIGINT AS total_prcp
FROM daily_values
WHERE element IN ('TMAX', 'TMIN', 'PRCP')
GROUP BY ALL
