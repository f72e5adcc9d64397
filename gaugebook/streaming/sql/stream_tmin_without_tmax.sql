SELECT station_id, count(*) AS unpaired_days, min(obs_date) AS first_date, max(obs_date) AS last_date
FROM (
    SELECT station_id, obs_date FROM observations WHERE element = 'TMIN'
    EXCEPT
    SELECT station_id, obs_date FROM observations WHERE element = 'TMAX'
)
WHERE station_id IS NOT NULL AND obs_date IS NOT NULL
GROUP BY station_id
