WITH lows AS (
    SELECT city, utc_hour, min(value) AS low
    FROM readings
    WHERE dataset = 'pressure' AND value BETWEEN 850 AND 1100
    GROUP BY ALL
)
SELECT this.city, this.utc_hour AS hour_start, this.low AS pressure, earlier.low AS earlier_pressure,
    earlier.low - this.low AS fall
FROM lows AS this
JOIN lows AS earlier ON earlier.city = this.city AND earlier.utc_hour = this.utc_hour - INTERVAL 3 HOUR
WHERE fall >= 4
