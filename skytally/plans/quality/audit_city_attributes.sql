SELECT city, count(*) AS entries, count(*) FILTER (usable) AS usable_entries,
    count(DISTINCT country) FILTER (usable) AS countries,
    count(DISTINCT timezone) FILTER (usable) AS zones,
    count(*) FILTER (usable AND NOT known) AS unknown_zone_entries,
    coalesce(any_value(governed), 0) AS readings
FROM (
    SELECT *, country <> '' AND timezone <> '' AS usable,
        timezone IN (SELECT name FROM pg_timezone_names() WHERE name NOT LIKE 'SystemV/%')
            OR regexp_full_match(timezone, 'GMT[+-]([01]?\d|2[0-3])(:[0-5]\d)?') AS known
    FROM city_attributes
    WHERE city <> ''
)
LEFT JOIN (SELECT city, count(*) AS governed FROM readings WHERE dataset = 'temperature' GROUP BY city) USING (city)
GROUP BY city
