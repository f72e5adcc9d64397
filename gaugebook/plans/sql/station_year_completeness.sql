WITH counted AS (
    SELECT station_id, element, year(obs_date)::INTEGER AS obs_year, count(*) AS usable_days
    FROM daily_values
    JOIN core_elements USING (element)
    GROUP BY ALL
)
SELECT *, usable_days / (make_date(obs_year + 1, 1, 1) - make_date(obs_year, 1, 1)) AS completeness
FROM counted
