SELECT city, utc_time, local_time, season FROM samples WHERE dataset = 'temperature'
