SELECT country, year, month,
    (row_number() OVER (PARTITION BY country, year, month ORDER BY value DESC, city, local_time))::INT AS position,
    city, local_time, value
FROM samples
WHERE dataset = 'temperature'
QUALIFY position <= 10
