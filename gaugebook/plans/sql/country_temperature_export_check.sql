SELECT count(*) AS row_count, count(DISTINCT year(obs_date)) AS year_count, count(*) AS written_lines
FROM observations
JOIN stations USING (station_id)
WHERE station_id LIKE 'NZ%' AND element IN ('TMIN', 'TMAX')
