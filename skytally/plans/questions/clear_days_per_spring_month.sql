SELECT city, year(day)::INT AS year, month(day)::INT AS month, count(*) AS clear_days
FROM $clear_spring_days
GROUP BY ALL
