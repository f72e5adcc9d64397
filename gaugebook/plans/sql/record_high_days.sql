SELECT
    station_id,
    obs_date,
    value AS tmax,
    max(value) OVER earlier AS previous_record,
    (min({'rank': -value::BIGINT, 'day': obs_date}) OVER earlier).day AS previous_date
FROM daily_values
WHERE element = 'TMAX'
WINDOW earlier AS (PARTITION BY station_id ORDER BY obs_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
QUALIFY tmax > previous_record
