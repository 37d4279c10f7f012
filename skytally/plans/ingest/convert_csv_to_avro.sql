SELECT dataset, city, count(*) AS readings, min(utc_time) AS first_time, max(utc_time) AS last_time
FROM (SELECT *, try_cast(datetime AS TIMESTAMP) AS utc_time FROM $scan_csv)
WHERE strftime(utc_time, '%Y-%m-%d %H:%M:%S') = datetime AND year(utc_time) BETWEEN 1 AND 9999
    AND city <> '' AND value <> ''
    AND (dataset = 'weather_description'
        OR regexp_full_match(value, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
            AND isfinite(try_cast(value AS DOUBLE)))
GROUP BY ALL
