WITH accepted AS (
    SELECT DISTINCT
        CASE WHEN layout = 'normalized' THEN 1 WHEN dataset = 'temperature' THEN 2 ELSE 3 END AS trust,
        if(city IN (SELECT city FROM cities), city, alike) AS listed_as, utc_time, value
    FROM sound_rows
    JOIN (SELECT lower(nfc_normalize(trim(city, ' '))) AS folded, min(city) AS alike FROM cities GROUP BY ALL)
        ON folded = lower(nfc_normalize(trim(city, ' ')))
    WHERE dataset IN ('temperature', 'zoned_temperature') AND value BETWEEN 180 AND 340
)
SELECT listed_as AS city, hour_start, ['temperature', 'joined_temperature', 'zoned_temperature'][min(trust)] AS source,
    arg_min(counted, trust) AS readings, arg_min(mean, trust) AS value, count(*)::INT AS sources,
    max(mean) - min(mean) AS spread
FROM (
    SELECT listed_as, date_trunc('hour', utc_time) AS hour_start, trust, count(*) AS counted, avg(value) AS mean
    FROM accepted GROUP BY ALL
)
GROUP BY listed_as, hour_start
