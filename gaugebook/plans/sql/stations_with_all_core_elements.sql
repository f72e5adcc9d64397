SELECT station_id, core_element_count FROM coverage WHERE core_element_count = 5
