SELECT
    s.* EXCLUDE (line_no),
    s.station_id[1:2] AS country_code,
    countries.name AS country_name,
    states.name AS state_name,
    start_year,
    end_year,
    element_count,
    core_element_count
FROM station_text s
LEFT JOIN countries ON countries.code = s.station_id[1:2]
LEFT JOIN states ON states.code = s.state
LEFT JOIN coverage ON coverage.station_id = s.station_id
