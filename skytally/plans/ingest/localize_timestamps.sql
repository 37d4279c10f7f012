SELECT city, utc_time, local_time FROM samples WHERE dataset = 'temperature'
