SELECT year, city FROM $clear_days_per_spring_month WHERE clear_days >= 15 GROUP BY ALL HAVING count(*) = 3
