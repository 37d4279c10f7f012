WITH highs AS (SELECT country, city, day, max(value) AS high FROM samples WHERE dataset = 'temperature' GROUP BY ALL),
thresholds AS (
    SELECT country, city, list_sort(list(high))[(9 * count(*) + 9) // 10] AS threshold FROM highs GROUP BY ALL
)
SELECT country, city, min(day) AS first_day, max(day) AS last_day, count(*)::INT AS days, max(high) AS peak, threshold
FROM (
    SELECT *, day - (row_number() OVER (PARTITION BY country, city ORDER BY day))::INT AS run
    FROM highs JOIN thresholds USING (country, city)
    WHERE high > threshold
)
GROUP BY country, city, run, threshold
HAVING count(*) >= 3
