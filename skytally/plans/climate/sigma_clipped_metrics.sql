WITH RECURSIVE remaining AS (
    SELECT 0 AS pass, year, month, country, value FROM samples WHERE dataset = 'temperature'
    UNION ALL
    SELECT pass + 1, year, month, country, value
    FROM remaining
    WHERE pass < 5
    WINDOW country_month AS (PARTITION BY year, month, country)
    QUALIFY abs(value - avg(value) OVER country_month) <= 3 * stddev_pop(value) OVER country_month + 1e-11
),
passes AS (
    SELECT pass, year, month, country, count(*) AS kept,
        avg(value) AS mean, stddev_pop(value) AS stdev, min(value) AS min, max(value) AS max
    FROM remaining
    GROUP BY ALL
)
SELECT year, month, country, kept, max(kept) OVER country_month - kept AS removed,
    (count(DISTINCT kept) OVER country_month - 1)::INT AS rounds, mean, stdev, min, max
FROM passes
WINDOW country_month AS (PARTITION BY year, month, country)
QUALIFY pass = 5
