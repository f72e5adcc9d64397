SELECT * FROM site_pairs WHERE id1 < id2 AND distance_km <= 10
