WITH clear_hours AS (
    SELECT year, country, city, month, day, hour(local_time)
    FROM samples
    WHERE dataset = 'weather_description' AND month IN (3, 4, 5)
    GROUP BY ALL
    HAVING bool_and(lower(trim(text, ' ')) = 'sky is clear')
),
clear_days AS (SELECT year, country, city, month, day FROM clear_hours GROUP BY ALL HAVING count(*) >= 20),
clear_months AS (SELECT year, country, city, month, count(*) AS days FROM clear_days GROUP BY ALL HAVING days >= 15)
SELECT year, country, city, sum(days)::INT AS clear_days FROM clear_months GROUP BY ALL HAVING count(*) = 3
