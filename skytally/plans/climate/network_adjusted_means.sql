WITH RECURSIVE fit AS (
    SELECT 1 AS iteration, *, avg(cell) OVER (PARTITION BY country, year, month) AS level
    FROM (
        SELECT country, city, year, month, avg(value) AS cell
        FROM samples
        WHERE dataset = 'temperature' AND value BETWEEN 180 AND 340
        GROUP BY ALL
    )
    UNION ALL
    SELECT iteration + 1, country, city, year, month, cell,
        avg(cell - city_offset) OVER (PARTITION BY country, year, month)
    FROM (SELECT *, avg(cell - level) OVER (PARTITION BY country, city) AS city_offset FROM fit)
    WHERE iteration < 10
)
SELECT country, year, month, count(*) AS cities, avg(cell) AS raw_mean, any_value(level) AS adjusted_mean
FROM fit
WHERE iteration = 10
GROUP BY ALL
