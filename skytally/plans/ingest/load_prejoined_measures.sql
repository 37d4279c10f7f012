SELECT city, country, utc_time, local_time, value FROM prejoined_samples WHERE dataset = 'temperature'
