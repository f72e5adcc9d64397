SELECT row_number() OVER (ORDER BY round(distance_km, 6), id1, id2)::INTEGER AS pair_rank, *
FROM (FROM site_pairs WHERE id1 < id2 ORDER BY round(distance_km, 6), id1, id2 LIMIT 100)
