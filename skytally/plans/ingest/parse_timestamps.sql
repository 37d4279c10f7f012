SELECT city, datetime, utc_time FROM parsed_rows WHERE layout = 'normalized' AND dataset = 'temperature'
