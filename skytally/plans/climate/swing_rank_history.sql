WITH ranked AS MATERIALIZED (
    SELECT *, (row_number() OVER (PARTITION BY country, year ORDER BY swing DESC, city))::INT AS position
    FROM $city_swings
)
SELECT this.*, earlier.position AS previous_position
FROM ranked AS this
LEFT JOIN ranked AS earlier
    ON earlier.country = this.country AND earlier.city = this.city AND earlier.year = this.year - 1
