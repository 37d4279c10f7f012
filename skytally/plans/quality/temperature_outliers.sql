SELECT city, utc_time, value, median, mad, 0.6745 * (value - median) / mad AS score
FROM (
    SELECT *, quantile_disc(abs(value - median), 0.5) OVER (PARTITION BY city, date_trunc('month', utc_time)) AS mad
    FROM (
        SELECT *, quantile_disc(value, 0.5) OVER city_month AS median, count(*) OVER city_month AS n
        FROM readings
        WHERE dataset = 'temperature'
        WINDOW city_month AS (PARTITION BY city, date_trunc('month', utc_time))
    )
)
WHERE n >= 20 AND mad > 0 AND abs(score) > 3.5
