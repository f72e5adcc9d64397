-- The terms that the SQL definitions of the jobs share, as common table expressions over the tables.
WITH
station_text AS (
    SELECT
        line_no,
        trim(line[1:11], ' ') AS station_id,
        trim(line[13:20], ' ') AS latitude,
        trim(line[22:30], ' ') AS longitude,
        trim(line[32:37], ' ') AS elevation,
        trim(line[39:40], ' ') AS state,
        trim(line[42:71], ' ') AS name,
        trim(line[73:75], ' ') AS gsn_flag,
        trim(line[77:79], ' ') AS hcn_crn_flag,
        trim(line[81:85], ' ') AS wmo_id
    FROM station_lines
),
stations AS (
    SELECT * REPLACE (
        if(latitude SIMILAR TO '[+-]?[0-9]+(\.[0-9]+)?', try_cast(latitude AS DOUBLE), NULL) AS latitude,
        if(longitude SIMILAR TO '[+-]?[0-9]+(\.[0-9]+)?', try_cast(longitude AS DOUBLE), NULL) AS longitude,
        if(elevation SIMILAR TO '[+-]?[0-9]+(\.[0-9]+)?', try_cast(elevation AS DOUBLE), NULL) AS elevation
    )
    FROM station_text
),
inventory_text AS (
    SELECT
        line_no,
        trim(line[1:11], ' ') AS station_id,
        trim(line[13:20], ' ') AS latitude,
        trim(line[22:30], ' ') AS longitude,
        trim(line[32:35], ' ') AS element,
        trim(line[37:40], ' ') AS first_year,
        trim(line[42:45], ' ') AS last_year
    FROM inventory_lines
),
inventory AS (
    SELECT * REPLACE (
        if(latitude SIMILAR TO '[+-]?[0-9]+(\.[0-9]+)?', try_cast(latitude AS DOUBLE), NULL) AS latitude,
        if(longitude SIMILAR TO '[+-]?[0-9]+(\.[0-9]+)?', try_cast(longitude AS DOUBLE), NULL) AS longitude,
        if(first_year SIMILAR TO '[+-]?[0-9]+', try_cast(first_year AS INTEGER), NULL) AS first_year,
        if(last_year SIMILAR TO '[+-]?[0-9]+', try_cast(last_year AS INTEGER), NULL) AS last_year
    )
    FROM inventory_text
),
countries AS (
    SELECT line_no, trim(line[1:2], ' ') AS code, trim(line[4:50], ' ') AS name FROM country_lines
),
states AS (
    SELECT line_no, trim(line[1:2], ' ') AS code, trim(line[4:50], ' ') AS name FROM state_lines
),
core_elements AS (
    SELECT unnest(['PRCP', 'SNOW', 'SNWD', 'TMAX', 'TMIN']) AS element
),
coverage AS (
    SELECT
        station_id,
        min(first_year) AS start_year,
        max(last_year) AS end_year,
        list(DISTINCT element ORDER BY element) AS elements,
        count(DISTINCT element) AS element_count,
        nullif(count(DISTINCT element) FILTER (element IN (FROM core_elements)), 0) AS core_element_count
    FROM inventory
    GROUP BY station_id
),
sites AS (
    SELECT *
    FROM (FROM stations QUALIFY line_no = min(line_no) OVER (PARTITION BY station_id))
    WHERE station_id != '' AND abs(latitude) <= 90 AND abs(longitude) <= 180
),
-- Every two different sites, in both directions.
site_pairs AS (
    SELECT
        a.station_id AS id1,
        b.station_id AS id2,
        2 * 6373 * asin(sqrt(least(
            pow(sin((radians(b.latitude) - radians(a.latitude)) / 2), 2)
                + cos(radians(a.latitude)) * cos(radians(b.latitude))
                * pow(sin((radians(b.longitude) - radians(a.longitude)) / 2), 2),
            1
        ))) AS distance_km
    FROM sites a
    JOIN sites b ON a.station_id != b.station_id
),
daily_values AS (
    SELECT station_id, obs_date, element, if(element = 'TMIN', min(obs_value), max(obs_value)) AS value
    FROM observations
    WHERE station_id IS NOT NULL AND obs_date IS NOT NULL AND element IS NOT NULL AND obs_value IS NOT NULL
        AND quality_flag IS NULL
    GROUP BY station_id, obs_date, element
),
daily_rows AS (
    SELECT
        line_no,
        file_year,
        nullif(part[1], '') AS station_id,
        if(part[2] SIMILAR TO '[0-9]{8}' AND part[2] NOT LIKE '0000%', try_strptime(part[2], '%Y%m%d')::DATE, NULL)
            AS obs_date,
        nullif(part[3], '') AS element,
        if(part[4] SIMILAR TO '[+-]?[0-9]+', try_cast(part[4] AS INTEGER), NULL) AS obs_value,
        nullif(part[5], '') AS measurement_flag,
        nullif(part[6], '') AS quality_flag,
        nullif(part[7], '') AS source_flag,
        nullif(part[8], '') AS observation_time
    FROM (SELECT *, string_split(line, ',') AS part FROM daily_lines WHERE trim(line, ' ') != '')
),
winning_updates AS (
    SELECT *
    FROM observation_updates
    WHERE station_id IS NOT NULL AND obs_date IS NOT NULL AND element IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY station_id, obs_date, element ORDER BY issued_at DESC, update_id DESC) = 1
),
updated_observations AS (
    SELECT o.* FROM observations o ANTI JOIN winning_updates USING (station_id, obs_date, element)
    UNION ALL BY NAME
    SELECT * EXCLUDE (update_id, issued_at, is_delete), year(obs_date)::INTEGER AS file_year
    FROM winning_updates
    WHERE NOT is_delete
)
