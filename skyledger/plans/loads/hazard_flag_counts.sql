SELECT is_potentially_hazardous_asteroid, count(*) AS n
FROM approach_loads
WHERE is_potentially_hazardous_asteroid IS NOT NULL
GROUP BY 1
