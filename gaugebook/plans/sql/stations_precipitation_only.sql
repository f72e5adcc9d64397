SELECT station_id, count(*) AS prcp_lines
FROM inventory
WHERE station_id NOT IN (SELECT station_id FROM inventory WHERE element != 'PRCP')
GROUP BY station_id
