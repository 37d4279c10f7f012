SELECT *, quantile_disc(gap_seconds, 0.5) OVER (PARTITION BY city) AS usual_seconds
FROM (
    SELECT city, lag(utc_time) OVER (PARTITION BY city ORDER BY utc_time) AS gap_start, utc_time AS gap_end,
        date_diff('second', gap_start, gap_end) AS gap_seconds
    FROM (SELECT DISTINCT city, utc_time FROM readings WHERE dataset = 'temperature')
)
QUALIFY gap_seconds > greatest(3600, 3 * usual_seconds)
