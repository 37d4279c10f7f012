WITH states AS $hourly_conditions
SELECT country, earlier.description AS from_state, later.description AS to_state, count(*) AS transitions,
    transitions / sum(count(*)) OVER (PARTITION BY country, from_state) AS probability
FROM states AS earlier
JOIN states AS later ON later.city = earlier.city AND later.utc_hour = earlier.utc_hour + INTERVAL 1 HOUR
JOIN (SELECT DISTINCT city, country FROM cities) AS listed ON listed.city = earlier.city
GROUP BY country, from_state, to_state
