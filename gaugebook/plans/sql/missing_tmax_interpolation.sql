WITH missing AS (
    SELECT station_id, obs_date
    FROM daily_values
    SEMI JOIN sites USING (station_id)
    GROUP BY ALL
    HAVING bool_or(element = 'TMIN') AND NOT bool_or(element = 'TMAX')
),
near AS MATERIALIZED (FROM site_pairs WHERE distance_km <= 50),
offers AS (
    SELECT missing.*, value, 1 / pow(greatest(distance_km, 1), 2) AS weight
    FROM missing
    JOIN near ON id1 = missing.station_id
    JOIN daily_values other ON other.station_id = id2 AND other.obs_date = missing.obs_date AND element = 'TMAX'
)
SELECT station_id, obs_date, count(value) AS neighbour_count, sum(weight * value) / sum(weight) AS estimated_tmax
FROM missing
LEFT JOIN offers USING (station_id, obs_date)
GROUP BY station_id, obs_date
