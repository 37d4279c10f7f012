SELECT country, year, count(DISTINCT (city, day)) AS summaries, count(*) AS samples,
    fsum(value) AS total, favg(value) AS mean
FROM samples
WHERE dataset = 'temperature'
GROUP BY ALL
