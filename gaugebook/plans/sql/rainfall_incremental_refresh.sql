SELECT
    station_id[1:2] AS country_code,
    year(obs_date)::INTEGER AS obs_year,
    count(*) AS value_count,
    sum(obs_value)::BIGINT AS value_sum,
    avg(obs_value) AS average_rainfall
FROM updated_observations
WHERE element = 'PRCP' AND station_id IS NOT NULL AND obs_date IS NOT NULL AND obs_value IS NOT NULL
GROUP BY ALL
