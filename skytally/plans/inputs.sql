-- The checked readings and placed samples that the statements of all jobs start from.
WITH raw_rows AS NOT MATERIALIZED (
    SELECT 'temperature' AS dataset, datetime, city, value AS text FROM temperature
    UNION ALL SELECT 'humidity', datetime, city, value FROM humidity
    UNION ALL SELECT 'pressure', datetime, city, value FROM pressure
    UNION ALL SELECT 'weather_description', datetime, city, value FROM weather_description
),
prejoined_raw_rows AS NOT MATERIALIZED (
    SELECT 'temperature' AS dataset, datetime, city, value::VARCHAR AS text, timezone, country
    FROM joined_temperature
    UNION ALL SELECT 'humidity', datetime, city, value::VARCHAR, timezone, country FROM joined_humidity
    UNION ALL SELECT 'pressure', datetime, city, value::VARCHAR, timezone, country FROM joined_pressure
    UNION ALL SELECT 'weather_description', datetime, city, value, timezone, 'none' FROM joined_weather_description
    UNION ALL SELECT 'zoned_temperature', datetime, city, value::VARCHAR, timezone, 'none' FROM zoned_temperature
),
parsed_rows AS NOT MATERIALIZED (
    SELECT *,
        CASE WHEN regexp_full_match(datetime, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
                AND datetime >= '0001'
            THEN try_cast(datetime AS TIMESTAMP) END AS utc_time,
        CASE WHEN regexp_full_match(text, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                AND isfinite(try_cast(text AS DOUBLE))
            THEN try_cast(text AS DOUBLE) END AS value
    FROM (
        SELECT 'normalized' AS layout, * FROM raw_rows
        UNION ALL BY NAME SELECT 'prejoined' AS layout, * FROM prejoined_raw_rows
        UNION ALL BY NAME SELECT 'updates' AS layout, * RENAME (value AS text) FROM temperature_updates
    )
),
sound_rows AS NOT MATERIALIZED (
    SELECT * FROM parsed_rows
    WHERE city <> '' AND text <> '' AND utc_time IS NOT NULL
        AND (value IS NOT NULL OR dataset = 'weather_description')
),
readings AS NOT MATERIALIZED (
    SELECT dataset, city, utc_time, date_trunc('hour', utc_time) AS utc_hour, text, value
    FROM sound_rows WHERE layout = 'normalized'
),
cities AS NOT MATERIALIZED (
    SELECT * FROM city_attributes WHERE city <> '' AND country <> '' AND timezone <> ''
),
zoned_rows AS NOT MATERIALIZED (
    SELECT 'normalized' AS layout, dataset, city, country, timezone, utc_time, text, value
    FROM readings JOIN cities USING (city)
    UNION ALL
    SELECT layout, dataset, city, country, timezone, utc_time, text, value
    FROM sound_rows WHERE layout = 'prejoined' AND timezone <> '' AND country <> ''
),
placed_rows AS NOT MATERIALIZED $in_local_time,
samples AS NOT MATERIALIZED (SELECT * FROM placed_rows WHERE layout = 'normalized'),
prejoined_samples AS NOT MATERIALIZED (SELECT * FROM placed_rows WHERE layout = 'prejoined')
