SELECT city, country, timezone FROM cities
