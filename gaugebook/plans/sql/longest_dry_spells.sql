WITH dry AS (SELECT station_id, obs_date FROM daily_values WHERE element = 'PRCP' AND value = 0),
first_days AS (FROM dry EXCEPT SELECT station_id, obs_date + 1 FROM dry),
last_days AS (FROM dry EXCEPT SELECT station_id, obs_date - 1 FROM dry)
SELECT
    f.station_id,
    f.obs_date AS spell_start,
    l.obs_date AS spell_end,
    (l.obs_date - f.obs_date + 1)::INTEGER AS dry_days
FROM first_days f
ASOF JOIN last_days l ON l.station_id = f.station_id AND f.obs_date <= l.obs_date
QUALIFY row_number() OVER (PARTITION BY f.station_id ORDER BY dry_days DESC, spell_start) = 1
