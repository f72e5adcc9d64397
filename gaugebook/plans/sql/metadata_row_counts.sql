SELECT
    (SELECT count(*) FROM station_lines) AS station_rows,
    (SELECT count(*) FROM country_lines) AS country_rows,
    (SELECT count(*) FROM state_lines) AS state_rows,
    (SELECT count(*) FROM inventory_lines) AS inventory_rows,
    (SELECT count(*) FROM stations WHERE wmo_id = '') AS stations_without_wmo_id
