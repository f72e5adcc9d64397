SELECT
    station_id,
    obs_date,
    element,
    obs_value,
    quality_flag,
    source_flag,
    count(*) OVER reading AS row_count,
    count(DISTINCT obs_value) OVER reading AS distinct_values
FROM observations
WHERE station_id IS NOT NULL AND obs_date IS NOT NULL AND element IS NOT NULL
WINDOW reading AS (PARTITION BY station_id, obs_date, element)
QUALIFY 1 = row_number() OVER (
    reading
    ORDER BY
        obs_value IS NULL,
        quality_flag IS NOT NULL,
        if(element = 'TMIN', obs_value, NULL),
        obs_value DESC,
        quality_flag,
        source_flag NULLS FIRST
)
