SELECT name
FROM asteroids
WHERE searching_date >= DATE '2024-04-23' AND searching_date < DATE '2024-04-26'
  AND miss_distance_km >= 25000000 AND miss_distance_km < 50000000
