SELECT station_id, latitude, longitude, o.* EXCLUDE (station_id, file_year)
FROM observations o
JOIN station_text USING (station_id)
WHERE station_id LIKE 'NZ%' AND element IN ('TMIN', 'TMAX')
