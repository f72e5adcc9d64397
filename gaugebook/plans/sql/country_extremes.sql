SELECT station_id[1:2] AS country_code, element, value AS record_value, station_id, obs_date
FROM daily_values
JOIN core_elements USING (element)
QUALIFY 1 = row_number() OVER (
    PARTITION BY country_code, element
    ORDER BY if(element = 'TMIN', value, NULL), value DESC, obs_date, station_id
)
