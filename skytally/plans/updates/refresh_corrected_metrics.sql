WITH zoned_rows AS (
    SELECT *
    FROM (
        SELECT city, utc_time, value FROM $upsert_temperature_updates
        UNION ALL
        SELECT city, utc_time, NULL FROM $counted_updates WHERE received_at >= TIMESTAMP '2018-01-01'
    )
    JOIN cities USING (city)
)
SELECT year, month, country, avg(value) AS mean, stddev_pop(value) AS stdev, min(value) AS min, max(value) AS max,
    bool_or(value IS NULL) AS refreshed
FROM $in_local_time
GROUP BY ALL
HAVING count(value) > 0
