SELECT
    station_id[1:2] AS country_code,
    element,
    count(*) AS value_count,
    list(obs_value ORDER BY obs_value)[(5 * count(*) + 99) // 100] AS p05,
    list(obs_value ORDER BY obs_value)[(50 * count(*) + 99) // 100] AS p50,
    list(obs_value ORDER BY obs_value)[(95 * count(*) + 99) // 100] AS p95
FROM observations
JOIN core_elements USING (element)
WHERE station_id IS NOT NULL AND obs_value IS NOT NULL AND quality_flag IS NULL
GROUP BY country_code, element
