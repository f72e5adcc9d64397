SELECT
    row_number() OVER (ORDER BY station_id NULLS FIRST, obs_date NULLS FIRST, element, obs_value NULLS FIRST) AS row_no,
    station_id,
    obs_date,
    element,
    obs_value
FROM observations
JOIN core_elements USING (element)
