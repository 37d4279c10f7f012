SELECT DISTINCT city, utc_time, t.value AS temperature, h.value AS humidity
FROM readings AS t JOIN readings AS h USING (city, utc_time)
WHERE t.dataset = 'temperature' AND h.dataset = 'humidity'
