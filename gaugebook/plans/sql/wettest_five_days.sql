WITH periods AS (
    SELECT station_id, year(obs_date)::INTEGER AS obs_year, sum(value) OVER five AS total, obs_date AS end_date
    FROM daily_values
    WHERE element = 'PRCP'
    WINDOW five AS (PARTITION BY station_id ORDER BY obs_date RANGE INTERVAL 4 DAYS PRECEDING)
    QUALIFY count(*) OVER five = 5
)
SELECT station_id, obs_year, total::BIGINT AS total_prcp, end_date
FROM periods
QUALIFY row_number() OVER (PARTITION BY station_id, obs_year ORDER BY total DESC, end_date) = 1
