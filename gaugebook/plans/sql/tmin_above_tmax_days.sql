SELECT
    station_id,
    obs_date,
    min(obs_value) FILTER (element = 'TMIN') AS tmin,
    max(obs_value) FILTER (element = 'TMAX') AS tmax,
    tmin::BIGINT - tmax AS excess,
    count(quality_flag) > 0 AS any_flagged
FROM observations
WHERE element IN ('TMIN', 'TMAX') AND station_id IS NOT NULL AND obs_date IS NOT NULL AND obs_value IS NOT NULL
GROUP BY station_id, obs_date
HAVING tmin > tmax
