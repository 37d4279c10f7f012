SELECT city, utc_time, year, month, day(local_time)::INT AS day, hour(local_time)::INT AS hour
FROM samples
WHERE dataset = 'temperature'
