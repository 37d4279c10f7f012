SELECT country, city, swing FROM $city_swings WHERE year = 2017
