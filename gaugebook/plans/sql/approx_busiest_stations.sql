SELECT station_id, count(*) AS approx_rows
FROM observations
WHERE station_id IS NOT NULL
GROUP BY station_id
HAVING 100 * count(*) >= (SELECT count(station_id) FROM observations)
