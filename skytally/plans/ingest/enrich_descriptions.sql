SELECT layout, city, local_time, text AS description FROM placed_rows WHERE dataset = 'weather_description'
