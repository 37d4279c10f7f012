SELECT city, utc_hour AS hour_start, temperature, humidity, pressure, description, hours.readings
FROM (
    SELECT city, utc_hour, count(*) AS readings,
        avg(value) FILTER (dataset = 'temperature') AS temperature,
        avg(value) FILTER (dataset = 'humidity') AS humidity,
        avg(value) FILTER (dataset = 'pressure') AS pressure
    FROM readings
    GROUP BY ALL
) AS hours
LEFT JOIN $hourly_conditions USING (city, utc_hour)
