SELECT
    update_id,
    station_id,
    obs_date,
    element,
    row_number() OVER versions::INTEGER AS version_no,
    is_delete,
    obs_value,
    issued_at AS valid_from,
    lead(issued_at) OVER versions AS valid_to,
    valid_to IS NULL AND NOT is_delete AS is_current
FROM (SELECT DISTINCT * FROM observation_updates)
WHERE station_id IS NOT NULL AND obs_date IS NOT NULL AND element IS NOT NULL
WINDOW versions AS (PARTITION BY station_id, obs_date, element ORDER BY issued_at, update_id)
