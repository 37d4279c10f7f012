SELECT datetime, city, value FROM temperature
