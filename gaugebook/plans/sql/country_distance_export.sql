WITH own AS (
    SELECT
        sites.station_id,
        written.latitude,
        written.longitude,
        radians(sites.latitude::FLOAT::DOUBLE) AS north,
        radians(sites.longitude::FLOAT::DOUBLE) AS east
    FROM sites
    JOIN station_text written USING (line_no)
    WHERE sites.station_id LIKE 'NZ%'
)
SELECT
    a.station_id AS id1,
    a.latitude AS latitude1,
    a.longitude AS longitude1,
    b.station_id AS id2,
    b.latitude AS latitude2,
    b.longitude AS longitude2,
    (2 * 6373 * asin(sqrt(least(
        pow(sin((b.north - a.north) / 2), 2) + cos(a.north) * cos(b.north) * pow(sin((b.east - a.east) / 2), 2),
        1
    ))))::FLOAT AS distance_km
FROM own a
JOIN own b ON a.station_id < b.station_id
QUALIFY row_number() OVER (PARTITION BY distance_km ORDER BY id1, id2) = 1
