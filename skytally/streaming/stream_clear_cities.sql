SELECT * FROM $clear_cities
