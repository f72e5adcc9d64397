WITH checked AS (
    SELECT
        line_no,
        file_year,
        line,
        CASE
            WHEN len(string_split(line, ',')) != 8 THEN 'field_count'
            WHEN station_id IS NULL THEN 'station_id'
            WHEN obs_date IS NULL THEN 'date'
            WHEN element IS NULL THEN 'element'
            WHEN obs_value IS NULL THEN 'value'
        END AS reason
    FROM daily_lines
    JOIN daily_rows USING (line_no, file_year)
)
SELECT * FROM checked WHERE reason IS NOT NULL
