SELECT id, searching_date, name, estimated_diameter_max_km
FROM asteroids
WHERE NOT isnan(estimated_diameter_max_km)
QUALIFY estimated_diameter_max_km = max(estimated_diameter_max_km) OVER ()
