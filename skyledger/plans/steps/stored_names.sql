SELECT name FROM asteroids
