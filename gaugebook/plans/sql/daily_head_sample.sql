SELECT
    * EXCLUDE (file_year),
    coalesce(station_id IN (SELECT station_id FROM stations), false) AS station_listed,
    coalesce(station_id IN (SELECT station_id FROM stations JOIN coverage USING (station_id)), false) AS station_covered
FROM (FROM daily_rows WHERE file_year = 2021 ORDER BY line_no LIMIT 1000)
