WITH maxima AS (FROM daily_values WHERE element = 'TMAX'),
near AS MATERIALIZED (FROM site_pairs WHERE distance_km <= 50)
SELECT
    own.station_id,
    own.obs_date,
    own.value AS tmax,
    count(*) AS neighbour_count,
    median(other.value::DOUBLE) AS neighbour_median,
    abs(tmax - neighbour_median) > 80 AS is_suspect
FROM near
JOIN maxima own ON own.station_id = id1
JOIN maxima other ON other.station_id = id2 AND other.obs_date = own.obs_date
GROUP BY own.station_id, own.obs_date, own.value
HAVING count(*) >= 3
