SELECT * FROM asteroids
