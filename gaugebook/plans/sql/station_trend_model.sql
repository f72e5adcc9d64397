-- Least squares by taking out one term after the other: first the sine, then the cosine, then the trend.
WITH days AS (
    SELECT
        station_id,
        value::DOUBLE AS y,
        (obs_date - DATE '2012-01-01') / 365.25::DOUBLE AS t,
        cos(2 * pi() * t) AS c,
        sin(2 * pi() * t) AS s
    FROM daily_values
    WHERE element = 'TMAX'
    WINDOW station AS (PARTITION BY station_id)
    QUALIFY count(DISTINCT date_trunc('month', obs_date)) OVER station >= 24
        AND count(DISTINCT month(obs_date)) OVER station = 12
),
without_sine AS (
    SELECT
        *,
        y - regr_slope(y, s) OVER station * s AS y1,
        t - regr_slope(t, s) OVER station * s AS t1,
        c - regr_slope(c, s) OVER station * s AS c1
    FROM days
    WINDOW station AS (PARTITION BY station_id)
),
without_cosine AS (
    SELECT *, y1 - regr_slope(y1, c1) OVER station * c1 AS y2, t1 - regr_slope(t1, c1) OVER station * c1 AS t2
    FROM without_sine
    WINDOW station AS (PARTITION BY station_id)
),
with_trend AS (SELECT *, regr_slope(y2, t2) OVER (PARTITION BY station_id) AS trend FROM without_cosine),
with_cosine AS (SELECT *, regr_slope(y1 - trend * t1, c1) OVER (PARTITION BY station_id) AS cosine FROM with_trend),
with_sine AS (
    SELECT *, regr_slope(y - trend * t - cosine * c, s) OVER (PARTITION BY station_id) AS sine FROM with_cosine
)
SELECT
    station_id,
    count(*) AS day_count,
    any_value(trend) AS trend_per_year,
    any_value(sqrt(cosine * cosine + sine * sine)) AS seasonal_amplitude,
    stddev_pop(y - trend * t - cosine * c - sine * s) AS rmse
FROM with_sine
GROUP BY station_id
