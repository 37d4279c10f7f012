SELECT dataset AS measure, city, country, utc_time, local_time,
    year, month, day(local_time)::INT AS day, hour(local_time)::INT AS hour, season, value
FROM samples
WHERE dataset <> 'weather_description'
