-- Least squares by removing one regressor from the others at a time.
WITH days AS (
    SELECT city, utc_time::DATE AS day, avg(value) AS y,
        cos(2 * pi() * (day - DATE '2016-01-01') / 365.25) AS c,
        sin(2 * pi() * (day - DATE '2016-01-01') / 365.25) AS s
    FROM readings
    WHERE dataset = 'temperature' AND value BETWEEN 180 AND 340
    GROUP BY city, day
    QUALIFY count(DISTINCT month(day)) OVER (PARTITION BY city) = 12
),
without_cos AS (
    SELECT *, y - c * regr_slope(y, c) OVER whole AS y_rest, s - c * regr_slope(s, c) OVER whole AS s_rest
    FROM days
    WINDOW whole AS (PARTITION BY city)
),
with_sin AS (SELECT *, regr_slope(y_rest, s_rest) OVER (PARTITION BY city) AS b FROM without_cos),
fitted AS (SELECT *, regr_slope(y - b * s, c) OVER (PARTITION BY city) AS a FROM with_sin)
SELECT city, count(*)::INT AS days, avg(y - a * c - b * s) AS level, max(sqrt(a * a + b * b)) AS amplitude,
    max(a) AS cos_term, max(b) AS sin_term, stddev_pop(y - a * c - b * s) AS rmse
FROM fitted
GROUP BY city
