SELECT city, utc_hour, text AS description
FROM readings
WHERE dataset = 'weather_description'
GROUP BY city, utc_hour, text
QUALIFY row_number() OVER (PARTITION BY city, utc_hour ORDER BY count(*) DESC, text) = 1
