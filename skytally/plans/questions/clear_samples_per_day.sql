SELECT city, local_time::DATE AS day, count(*) AS clear_samples FROM $clear_spring_samples GROUP BY ALL
