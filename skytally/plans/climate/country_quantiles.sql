SELECT country, year, month, n AS samples,
    sorted[(5 * n + 99) // 100] AS p05, sorted[(25 * n + 99) // 100] AS p25, sorted[(50 * n + 99) // 100] AS p50,
    sorted[(75 * n + 99) // 100] AS p75, sorted[(95 * n + 99) // 100] AS p95
FROM (
    SELECT country, year, month, count(*) AS n, list_sort(list(value)) AS sorted
    FROM samples
    WHERE dataset = 'temperature'
    GROUP BY ALL
)
