SELECT DISTINCT ON (city, utc_time) city, utc_time, count(*) OVER past_day AS samples,
    avg(value) OVER past_day AS mean, min(value) OVER past_day AS min, max(value) OVER past_day AS max
FROM readings
WHERE dataset = 'temperature'
WINDOW past_day AS (PARTITION BY city ORDER BY utc_time RANGE INTERVAL 86399 SECOND PRECEDING)
