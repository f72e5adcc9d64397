SELECT code, name, nullif((SELECT count(*) FROM stations WHERE station_id[1:2] = code), 0) AS station_count
FROM countries
