SELECT max(estimated_diameter_max_km) AS estimated_diameter_max_km
FROM approach_loads
WHERE NOT isnan(estimated_diameter_max_km)
