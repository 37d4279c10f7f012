WITH temperatures AS (SELECT * FROM readings WHERE dataset = 'temperature' AND value BETWEEN 180 AND 340),
humidities AS (
    SELECT city, utc_time, avg(value) AS value
    FROM readings
    WHERE dataset = 'humidity' AND value > 0 AND value <= 100
    GROUP BY ALL
),
matched AS (
    SELECT t.city, t.utc_time, t.value AS temperature,
        CASE WHEN h.utc_time >= t.utc_time - INTERVAL 3 HOUR THEN h.utc_time END AS humidity_time,
        CASE WHEN humidity_time IS NOT NULL THEN h.value END AS humidity,
        ln(humidity / 100) + 17.62 * (temperature - 273.15) / (243.12 + (temperature - 273.15)) AS gamma
    FROM temperatures AS t ASOF LEFT JOIN humidities AS h ON t.city = h.city AND t.utc_time >= h.utc_time
)
SELECT * EXCLUDE (gamma), 273.15 + 243.12 * gamma / (17.62 - gamma) AS dew_point FROM matched
