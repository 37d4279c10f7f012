WITH days AS (SELECT country, city, day, avg(value) AS mean FROM samples WHERE dataset = 'temperature' GROUP BY ALL)
SELECT country, city, this.day, this.mean, avg(other.mean) AS normal, count(*)::INT AS normal_days,
    this.mean - normal AS anomaly
FROM days AS this JOIN days AS other USING (country, city)
WHERE abs(dayofyear(this.day) - dayofyear(other.day)) NOT BETWEEN 8 AND 358
GROUP BY country, city, this.day, this.mean
