SELECT city, dataset, max(utc_time) AS utc_time, first(text ORDER BY readings.utc_time DESC, text) AS value,
    count(*) AS readings
FROM readings
GROUP BY city, dataset
