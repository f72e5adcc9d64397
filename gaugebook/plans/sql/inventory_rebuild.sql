SELECT
    station_id,
    element,
    min(year(obs_date))::INTEGER AS first_year,
    max(year(obs_date))::INTEGER AS last_year,
    concat_ws(
        ' ',
        rpad(station_id, 11, ' '),
        lpad(latitude, 8, ' '),
        lpad(longitude, 9, ' '),
        element,
        printf('%04d %04d', first_year, last_year)
    ) AS line
FROM observations
JOIN (FROM station_text QUALIFY line_no = min(line_no) OVER (PARTITION BY station_id)) USING (station_id)
WHERE station_id != '' AND obs_date IS NOT NULL AND length(element) = 4
GROUP BY station_id, element, latitude, longitude
