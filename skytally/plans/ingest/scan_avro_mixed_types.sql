SELECT utc_time, city, value FROM sound_rows WHERE dataset IN ('temperature', 'zoned_temperature')
