WITH named AS (FROM stations WHERE station_id != '')
SELECT line_no, 'blank_id' AS fault, station_id FROM stations WHERE station_id = ''
UNION ALL
SELECT line_no, 'repeated_id', station_id FROM named QUALIFY line_no > min(line_no) OVER (PARTITION BY station_id)
UNION ALL
SELECT line_no, 'bad_coordinates', station_id FROM named
WHERE (abs(latitude) <= 90 AND abs(longitude) <= 180) IS NOT TRUE
UNION ALL
SELECT line_no, 'unknown_country', station_id FROM named WHERE station_id[1:2] NOT IN (SELECT code FROM countries)
UNION ALL
SELECT line_no, 'unknown_state', station_id FROM named WHERE state != '' AND state NOT IN (SELECT code FROM states)
UNION ALL
SELECT line_no, 'no_inventory', station_id FROM named WHERE station_id NOT IN (SELECT station_id FROM inventory)
