SELECT * FROM city_hits
