SELECT dataset AS measure, city, tier,
    CASE tier WHEN 'day' THEN utc_time::DATE::TIMESTAMP WHEN 'hour' THEN utc_hour ELSE utc_time END AS period_start,
    count(*) AS readings, avg(value) AS mean, stddev_pop(value) AS stdev, min(value) AS min, max(value) AS max
FROM (
    SELECT *, row_number() OVER () AS reading,
        CASE WHEN utc_time < DATE '2018-02-01' - 365 THEN 'day'
            WHEN utc_time < DATE '2018-02-01' - 90 THEN 'hour' ELSE 'raw' END AS tier
    FROM readings WHERE dataset <> 'weather_description'
)
GROUP BY dataset, city, tier, period_start, if(tier = 'raw', reading, 0)
