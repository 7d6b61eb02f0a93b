SELECT first(name ORDER BY estimated_diameter_max_km DESC, loaded_at, batch_id, row_no)
           AS name_with_max_estimated_diam
FROM approach_loads
WHERE NOT isnan(estimated_diameter_max_km)
