SELECT
    count(*) AS total_stations,
    count(*) FILTER (start_year <= 2020 AND end_year >= 2020) AS active_2020,
    count(*) FILTER (gsn_flag = 'GSN') AS gsn_stations,
    count(*) FILTER (hcn_crn_flag = 'HCN') AS hcn_stations,
    count(*) FILTER (hcn_crn_flag = 'CRN') AS crn_stations,
    count(*) FILTER (gsn_flag != '' AND hcn_crn_flag != '') AS multi_network_stations,
    count(*) FILTER (latitude < 0) AS southern_stations,
    count(*) FILTER (
        station_id[1:2] IN (SELECT code FROM countries WHERE code != 'US' AND name LIKE '%United States%')
    ) AS us_territory_stations
FROM stations
LEFT JOIN coverage USING (station_id)
