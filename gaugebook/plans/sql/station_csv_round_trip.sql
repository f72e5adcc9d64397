SELECT
    line_no,
    station_id,
    state,
    name,
    wmo_id,
    elevation,
    (SELECT arg_min(c.name, c.line_no) FROM countries c WHERE c.code = station_id[1:2]) AS country_name
FROM stations
