SELECT city, utc_time, first(value ORDER BY n DESC, value) AS value,
    sum(n)::BIGINT AS copies, count(*) AS distinct_values
FROM (SELECT city, utc_time, value, count(*) AS n FROM readings WHERE dataset = 'temperature' GROUP BY ALL)
GROUP BY city, utc_time
