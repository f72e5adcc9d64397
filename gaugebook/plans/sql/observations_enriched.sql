SELECT
    o.station_id,
    obs_date,
    element,
    obs_value,
    quality_flag,
    s.name AS station_name,
    latitude,
    longitude,
    s.station_id[1:2] AS country_code,
    c.name AS country_name,
    t.name AS state_name
FROM observations o
LEFT JOIN (FROM stations QUALIFY line_no = min(line_no) OVER (PARTITION BY station_id)) s ON s.station_id = o.station_id
LEFT JOIN (SELECT code, arg_min(name, line_no) AS name FROM countries GROUP BY code) c ON c.code = s.station_id[1:2]
LEFT JOIN (SELECT code, arg_min(name, line_no) AS name FROM states GROUP BY code) t ON t.code = s.state
