SELECT update_id, received_at, kind, city, utc_time, value
FROM parsed_rows
WHERE layout = 'updates' AND city <> '' AND utc_time IS NOT NULL
    AND (kind = 'delete' OR kind = 'set' AND value IS NOT NULL)
