WITH means AS (
    SELECT
        year(obs_date)::INTEGER AS obs_year,
        station_id[1:2] AS country_code,
        count(*) AS station_days,
        avg(value) AS average_rainfall
    FROM daily_values
    WHERE element = 'PRCP' AND value >= 0 AND station_id IN (SELECT station_id FROM stations)
    GROUP BY ALL
)
SELECT *, rank() OVER (PARTITION BY obs_year ORDER BY average_rainfall DESC)::INTEGER AS rain_rank
FROM means
