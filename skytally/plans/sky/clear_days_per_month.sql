SELECT city, year, month, count(*)::INT AS observed_days, sum(clear)::BIGINT AS clear_samples,
    (count(*) FILTER (clear >= 20))::INT AS clear_days, clear_days >= 15 AS qualifies
FROM $observed_days
GROUP BY city, year, month
