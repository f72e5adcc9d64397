SELECT code, name, nullif((SELECT count(*) FROM stations WHERE state = code), 0) AS station_count
FROM states
