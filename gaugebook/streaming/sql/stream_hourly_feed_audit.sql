SELECT
    date_trunc('hour', issued_at) AS hour_start,
    count(DISTINCT update_id) AS update_count,
    count(DISTINCT update_id) FILTER (is_delete) AS delete_count,
    count(DISTINCT update_id) FILTER (s.station_id IS NULL) AS unknown_station_count
FROM observation_updates u
LEFT JOIN stations s ON s.station_id = u.station_id
GROUP BY hour_start
