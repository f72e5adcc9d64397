WITH maxima AS (FROM daily_values WHERE element = 'TMAX'),
thresholds AS (
    SELECT
        station_id,
        month(obs_date) AS obs_month,
        list(value ORDER BY value)[(90 * count(*) + 99) // 100] AS threshold,
        count(*) AS history
    FROM maxima
    GROUP BY station_id, obs_month
),
hot AS (
    SELECT station_id, obs_date, value, history
    FROM maxima
    JOIN thresholds USING (station_id)
    WHERE obs_month = month(obs_date) AND value > threshold
),
first_days AS (SELECT station_id, obs_date FROM hot EXCEPT SELECT station_id, obs_date + 1 FROM hot)
SELECT
    hot.station_id,
    f.obs_date AS wave_start,
    max(hot.obs_date) AS wave_end,
    count(*)::INTEGER AS hot_days,
    max(value) AS peak_tmax,
    min(history) AS history_days
FROM hot
ASOF JOIN first_days f ON f.station_id = hot.station_id AND hot.obs_date >= f.obs_date
GROUP BY ALL
HAVING count(*) >= 3
