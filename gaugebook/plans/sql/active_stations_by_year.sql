WITH station_years AS (
    SELECT station_id, start_year, end_year, unnest(generate_series(start_year, end_year))::INTEGER AS active_year
    FROM coverage
    WHERE station_id != '' AND station_id IN (SELECT station_id FROM stations)
)
SELECT
    station_id[1:2] AS country_code,
    active_year,
    count(*) AS active_stations,
    count(*) FILTER (active_year = start_year) AS opened_stations,
    count(*) FILTER (active_year = end_year) AS closed_stations
FROM station_years
GROUP BY ALL
