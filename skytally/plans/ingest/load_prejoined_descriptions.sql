SELECT city, utc_time, local_time, text AS description FROM prejoined_samples WHERE dataset = 'weather_description'
