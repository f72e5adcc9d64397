SELECT country_code, site_count, id1, id2, distance_km
FROM site_pairs
JOIN (SELECT station_id[1:2] AS country_code, count(*) AS site_count FROM sites GROUP BY ALL) ON country_code = id1[1:2]
WHERE id1 < id2 AND id1[1:2] = id2[1:2]
QUALIFY row_number() OVER (PARTITION BY country_code ORDER BY round(distance_km, 6), id1, id2) = 1
