SELECT
    id1 AS station_id,
    row_number() OVER (PARTITION BY id1 ORDER BY round(distance_km, 6), id2)::INTEGER AS neighbour_rank,
    id2 AS neighbour_id,
    distance_km
FROM site_pairs
QUALIFY neighbour_rank <= 5
