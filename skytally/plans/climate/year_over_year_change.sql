WITH cells AS (
    SELECT country, city, year, month, avg(value) AS cell FROM samples WHERE dataset = 'temperature' GROUP BY ALL
)
SELECT country, this.year, month, count(*) AS cities, avg(this.cell) AS mean, avg(earlier.cell) AS previous_mean,
    mean - previous_mean AS change
FROM cells AS this JOIN cells AS earlier USING (country, city, month)
WHERE earlier.year = this.year - 1
GROUP BY country, this.year, month
