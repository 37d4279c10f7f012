WITH hours AS (
    SELECT city, utc_hour, avg(value) AS value FROM readings WHERE dataset = 'temperature' GROUP BY ALL
),
gaps AS (
    SELECT *, date_diff('hour', utc_hour, lead(utc_hour) OVER in_order) AS span, lead(value) OVER in_order AS next
    FROM hours
    WINDOW in_order AS (PARTITION BY city ORDER BY utc_hour)
)
SELECT city, utc_hour AS hour_start, value, false AS filled FROM hours
UNION ALL
SELECT city, utc_hour + to_hours(step), value + (next - value) * step / span, true
FROM (SELECT *, unnest(range(1, span)) AS step FROM gaps WHERE span <= 6)
