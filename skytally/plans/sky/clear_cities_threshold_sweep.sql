WITH months AS (
    SELECT min_samples, city, year, month, count(*) FILTER (clear >= min_samples) AS clear_days
    FROM (SELECT *, unnest([12, 16, 20, 24]) AS min_samples FROM $observed_days WHERE month IN (3, 4, 5))
    GROUP BY min_samples, city, year, month
),
springs AS (
    SELECT min_samples, min_days, year, city, count(*) FILTER (clear_days >= min_days) AS clear_months
    FROM (SELECT *, unnest([10, 15, 20, 25]) AS min_days FROM months)
    GROUP BY min_samples, min_days, year, city
)
SELECT min_samples, min_days, year, count(*) FILTER (clear_months = 3) AS cities FROM springs GROUP BY ALL
