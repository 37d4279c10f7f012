SELECT city, min(utc_time) AS first_time, max(utc_time) AS last_time, count(*) AS readings, min(value) AS low
FROM (
    SELECT *, count(*) FILTER (begins) OVER (PARTITION BY city ORDER BY utc_time) AS episode
    FROM (
        SELECT *, utc_time >= lag(utc_time) OVER (PARTITION BY city ORDER BY utc_time) + INTERVAL 6 HOUR AS begins
        FROM readings
        WHERE dataset = 'temperature' AND value >= 180 AND value < 273.15::DOUBLE
    )
)
GROUP BY city, episode
