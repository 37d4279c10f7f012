SELECT city, min(day) AS first_day, max(day) AS last_day, count(*)::INT AS days,
    (count(*) OVER (PARTITION BY city))::INT AS spells
FROM (
    SELECT *, day - (row_number() OVER (PARTITION BY city ORDER BY day))::INT AS run
    FROM $observed_days
    WHERE clear >= 20
)
GROUP BY city, run
QUALIFY row_number() OVER (PARTITION BY city ORDER BY days DESC, first_day) = 1
