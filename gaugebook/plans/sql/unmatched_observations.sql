SELECT o.*, 'unknown_station' AS reason FROM observations o ANTI JOIN stations USING (station_id)
UNION ALL
SELECT o.*, 'no_inventory'
FROM observations o
SEMI JOIN stations USING (station_id)
ANTI JOIN inventory USING (station_id)
