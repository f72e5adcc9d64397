WITH sides AS (
    SELECT * EXCLUDE (file_year), true AS is_stored FROM observations
    UNION ALL BY NAME
    SELECT * EXCLUDE (line_no, file_year), false AS is_stored FROM daily_rows
),
readings AS (
    SELECT
        station_id, obs_date, element, is_stored,
        count(*) AS row_count,
        list_sort(list_distinct(list(obs_value))) AS obs_values,
        list_sort(list(DISTINCT (obs_value, measurement_flag, quality_flag, source_flag, observation_time))) AS content
    FROM sides
    WHERE station_id IS NOT NULL AND obs_date IS NOT NULL AND element IS NOT NULL
    GROUP BY ALL
)
SELECT
    station_id, obs_date, element,
    CASE WHEN s.row_count IS NULL THEN 'added' WHEN d.row_count IS NULL THEN 'removed' ELSE 'changed' END AS change_type,
    coalesce(s.row_count, 0) AS stored_rows,
    coalesce(d.row_count, 0) AS delivered_rows,
    coalesce(s.obs_values, []) AS stored_values,
    coalesce(d.obs_values, []) AS delivered_values
FROM (FROM readings WHERE is_stored) s
FULL JOIN (FROM readings WHERE NOT is_stored) d USING (station_id, obs_date, element)
WHERE s.content IS DISTINCT FROM d.content
