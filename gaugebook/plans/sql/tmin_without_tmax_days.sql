SELECT
    station_id,
    obs_date,
    count(*) FILTER (element = 'TMIN') AS tmin_rows,
    list(DISTINCT element ORDER BY element) AS elements
FROM observations
WHERE element IS NOT NULL
GROUP BY station_id, obs_date
HAVING bool_or(element = 'TMIN') AND NOT bool_or(element = 'TMAX')
