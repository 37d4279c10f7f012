SELECT country, time_bucket(INTERVAL 6 HOUR, utc_time) - to_hours(back) AS period_start, count(*) AS samples,
    avg(value) AS mean, min(value) AS min, max(value) AS max
FROM (SELECT *, unnest([0, 6, 12, 18]) AS back FROM prejoined_samples WHERE dataset = 'temperature')
GROUP BY ALL
