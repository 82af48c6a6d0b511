SELECT * FROM dim_cities
