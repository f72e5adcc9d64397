SELECT * FROM site_pairs WHERE id1 < id2 AND id1 LIKE 'NZ%' AND id2 LIKE 'NZ%'
