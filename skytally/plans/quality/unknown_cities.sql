SELECT city, count(*) AS row_count, count(DISTINCT dataset)::INT AS datasets, any_value(suggestion) AS suggestion
FROM raw_rows
LEFT JOIN (
    SELECT lower(nfc_normalize(trim(city, ' '))) AS folded, min(city) AS suggestion FROM cities GROUP BY ALL
) ON folded = lower(nfc_normalize(trim(city, ' ')))
WHERE city <> '' AND city NOT IN (SELECT city FROM cities)
GROUP BY city
