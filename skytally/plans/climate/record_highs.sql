WITH days AS $plausible_days
SELECT country, city, this.day, this.high, max(earlier.high) AS previous_high,
    first(earlier.day ORDER BY earlier.high DESC, earlier.day) AS previous_day
FROM days AS this JOIN days AS earlier USING (country, city, month)
WHERE earlier.day < this.day
GROUP BY country, city, this.day, this.high
HAVING this.high > previous_high
