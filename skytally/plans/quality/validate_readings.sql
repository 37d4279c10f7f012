SELECT dataset,
    CASE WHEN (datetime <> '' AND city <> '' AND text <> '') IS NOT TRUE THEN 'missing_field'
        WHEN utc_time IS NULL THEN 'bad_datetime'
        WHEN value IS NULL AND dataset <> 'weather_description' THEN 'bad_number'
        WHEN city NOT IN (SELECT city FROM cities) THEN 'unknown_city'
        ELSE 'accepted'
    END AS status,
    count(*) AS row_count
FROM parsed_rows
WHERE layout = 'normalized'
GROUP BY dataset, status
