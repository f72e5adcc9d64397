WITH rain AS (FROM daily_values WHERE element = 'PRCP'),
near AS MATERIALIZED (FROM site_pairs WHERE id1 < id2 AND distance_km <= 50)
SELECT
    id1,
    id2,
    distance_km,
    count(*) AS common_days,
    if(min(a.value) < max(a.value) AND min(b.value) < max(b.value), corr(a.value, b.value), NULL) AS correlation
FROM near
JOIN rain a ON a.station_id = id1
JOIN rain b ON b.station_id = id2 AND b.obs_date = a.obs_date
GROUP BY id1, id2, distance_km
HAVING count(*) >= 30
