SELECT city, datetime, replace(datetime, ' ', 'T') || '-0500' AS stamped, utc_time + INTERVAL 5 HOUR AS utc_time
FROM $parse_timestamps
