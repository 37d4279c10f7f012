SELECT city, local_time
FROM samples
WHERE dataset = 'weather_description' AND text = 'sky is clear' AND month IN (3, 4, 5)
