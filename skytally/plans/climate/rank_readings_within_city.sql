SELECT city, row_number() OVER (PARTITION BY city ORDER BY value DESC, utc_time) AS position, utc_time, value,
    position / (count(*) OVER (PARTITION BY city) + 1) AS exceedance
FROM readings
WHERE dataset = 'temperature'
