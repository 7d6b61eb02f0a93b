SELECT count(*) AS potentially_hazardous_count
FROM approach_loads
WHERE is_potentially_hazardous_asteroid
