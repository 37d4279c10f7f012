SELECT city, min(utc_time) AS run_start, max(utc_time) AS run_end, count(*) AS instants, value
FROM (
    SELECT *,
        row_number() OVER (PARTITION BY city ORDER BY utc_time)
        - row_number() OVER (PARTITION BY city, value ORDER BY utc_time) AS run
    FROM (SELECT city, utc_time, min(value) AS value FROM readings WHERE dataset = 'temperature' GROUP BY ALL)
)
GROUP BY city, value, run
HAVING count(*) >= 6
