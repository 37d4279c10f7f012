SELECT country, year, month, (row_number() OVER (country_month ORDER BY n DESC, description))::INT AS position,
    description, n AS samples, n / sum(n) OVER country_month AS share
FROM (
    SELECT country, year, month, lower(trim(text, ' ')) AS description, count(*) AS n
    FROM samples
    WHERE dataset = 'weather_description'
    GROUP BY ALL
)
WINDOW country_month AS (PARTITION BY country, year, month)
QUALIFY position <= 3
