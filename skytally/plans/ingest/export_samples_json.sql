SELECT country, city, local_time, value FROM samples WHERE dataset = 'pressure'
