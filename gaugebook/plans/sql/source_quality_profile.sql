SELECT
    file_year,
    source_flag,
    count(*) AS row_count,
    count(quality_flag) AS flagged_rows,
    count(*) FILTER (station_id IS NULL OR obs_date IS NULL OR element IS NULL OR obs_value IS NULL) AS incomplete_rows,
    count(*) FILTER (year(obs_date) < file_year) AS late_rows,
    count(quality_flag) / count(*) AS flagged_share
FROM observations
GROUP BY file_year, source_flag
