WITH reported AS (
    SELECT dataset, city, date_trunc('month', utc_time) AS start, count(*) AS n, count(DISTINCT utc_hour) AS hours
    FROM readings
    GROUP BY ALL
),
spans AS (
    SELECT dataset, city, unnest(generate_series(min(start), max(start), INTERVAL 1 MONTH)) AS start
    FROM reported
    GROUP BY dataset, city
)
SELECT dataset, city, year(start)::INT AS year, month(start)::INT AS month,
    coalesce(n, 0) AS readings, coalesce(hours, 0) AS covered_hours,
    covered_hours / date_diff('hour', start, start + INTERVAL 1 MONTH) AS coverage
FROM spans LEFT JOIN reported USING (dataset, city, start)
