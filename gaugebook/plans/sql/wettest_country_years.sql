WITH means AS (
    SELECT s.station_id[1:2] AS country_code, strftime(obs_date, '%Y') AS obs_year, avg(obs_value) AS average_rainfall
    FROM observations o
    LEFT JOIN stations s ON s.station_id = o.station_id
    WHERE element = 'PRCP' AND obs_value IS NOT NULL
    GROUP BY ALL
)
SELECT
    row_number() OVER (ORDER BY average_rainfall DESC, country_code NULLS FIRST, obs_year NULLS FIRST)::INTEGER
        AS rain_rank,
    *
FROM means
QUALIFY rain_rank <= 10
