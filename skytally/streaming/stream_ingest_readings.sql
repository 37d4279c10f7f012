SELECT city, country, utc_time, local_time, value FROM samples WHERE dataset = 'temperature'
