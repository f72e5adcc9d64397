SELECT count(*) AS unpaired_days, count(DISTINCT station_id) AS station_count
FROM (
    SELECT station_id, obs_date FROM observations WHERE element = 'TMIN'
    EXCEPT
    SELECT station_id, obs_date FROM observations WHERE element = 'TMAX'
)
