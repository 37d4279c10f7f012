WITH hours AS (
    SELECT dataset, city, utc_hour, if(min(value) = max(value), min(value), avg(value)) AS mean
    FROM readings
    WHERE dataset <> 'weather_description'
    GROUP BY ALL
)
SELECT city, a.dataset AS measure_a, b.dataset AS measure_b, count(*) AS hours,
    CASE WHEN min(a.mean) < max(a.mean) AND min(b.mean) < max(b.mean) THEN corr(a.mean, b.mean) END AS correlation
FROM hours AS a JOIN hours AS b USING (city, utc_hour)
WHERE a.dataset < b.dataset
GROUP BY ALL
HAVING count(*) >= 24
