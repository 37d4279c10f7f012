SELECT city, year, month, day, count(*) FILTER (text = 'sky is clear') AS clear
FROM samples
WHERE dataset = 'weather_description'
GROUP BY ALL
