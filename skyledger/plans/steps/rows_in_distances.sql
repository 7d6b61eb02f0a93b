SELECT * FROM asteroids WHERE miss_distance_km >= 25000000 AND miss_distance_km < 50000000
