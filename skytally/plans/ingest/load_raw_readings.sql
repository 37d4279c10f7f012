SELECT nullif(datetime, '') AS datetime, nullif(city, '') AS city, nullif(value, '') AS value FROM weather_description
