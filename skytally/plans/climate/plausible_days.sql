SELECT country, city, year, month, day, min(value) AS low, max(value) AS high
FROM samples
WHERE dataset = 'temperature' AND value BETWEEN 180 AND 340
GROUP BY ALL
