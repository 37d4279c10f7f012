WITH events AS (
    SELECT city, utc_time, min(value) AS value, NULL AS received_at, NULL AS update_id
    FROM readings WHERE dataset = 'temperature' GROUP BY city, utc_time
    UNION ALL
    SELECT city, utc_time, if(kind = 'set', value, NULL), received_at, update_id FROM $counted_updates
    QUALIFY row_number() OVER (PARTITION BY city, utc_time, received_at ORDER BY update_id DESC) = 1
),
changes AS (
    SELECT * FROM events
    QUALIFY value IS DISTINCT FROM lag(value) OVER (PARTITION BY city, utc_time ORDER BY received_at NULLS FIRST)
)
SELECT * FROM (
    SELECT city, utc_time, (count(value) OVER in_order)::INT AS version, value, received_at AS valid_from,
        lead(received_at) OVER in_order AS valid_to, update_id
    FROM changes
    WINDOW in_order AS (PARTITION BY city, utc_time ORDER BY received_at NULLS FIRST)
)
WHERE value IS NOT NULL
