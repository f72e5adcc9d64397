SELECT
    file_year,
    count(*) AS observation_rows,
    count(*) FILTER (listed.station_id IS NULL) AS unknown_station_rows,
    count(*) FILTER (coverage.station_id IS NULL) AS uncovered_rows
FROM observations o
LEFT JOIN (SELECT DISTINCT station_id FROM stations) listed ON listed.station_id = o.station_id
LEFT JOIN coverage ON coverage.station_id = listed.station_id
GROUP BY file_year
