WITH winners AS (
    SELECT * FROM $counted_updates
    QUALIFY row_number() OVER (PARTITION BY city, utc_time ORDER BY received_at DESC, update_id DESC) = 1
)
SELECT city, utc_time, value, update_id FROM winners WHERE kind = 'set'
UNION ALL
SELECT city, utc_time, value, NULL FROM readings ANTI JOIN winners USING (city, utc_time) WHERE dataset = 'temperature'
