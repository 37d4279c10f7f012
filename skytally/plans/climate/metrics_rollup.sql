SELECT CASE grouping(country, year, month)
        WHEN 0 THEN 'month' WHEN 1 THEN 'year' WHEN 3 THEN 'country' ELSE 'all' END AS level,
    country, year, month, count(*) AS samples,
    favg(value) AS mean, stddev_pop(value) AS stdev, min(value) AS min, max(value) AS max
FROM samples
WHERE dataset = 'temperature'
GROUP BY ROLLUP (country, year, month)
HAVING count(*) > 0
