SELECT country, city, day, count(*) AS samples, min(value) AS low, max(value) AS high, high - low AS spread,
    first(local_time ORDER BY value, local_time) AS low_time,
    first(local_time ORDER BY value DESC, local_time) AS high_time
FROM samples
WHERE dataset = 'temperature'
GROUP BY country, city, day
