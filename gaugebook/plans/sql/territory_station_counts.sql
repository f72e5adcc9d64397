WITH territories AS (
    SELECT DISTINCT code, string_split(name, '[')[-1][1:-2] AS sovereign FROM countries WHERE name LIKE '%[%]'
)
SELECT sovereign, count(DISTINCT code) AS territory_count, count(station_id) AS station_count
FROM territories
LEFT JOIN stations ON station_id[1:2] = code
GROUP BY sovereign
