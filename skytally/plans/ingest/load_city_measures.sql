SELECT city, utc_time, local_time, value FROM prejoined_samples WHERE dataset = 'zoned_temperature'
