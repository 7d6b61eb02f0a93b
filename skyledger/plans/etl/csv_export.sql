SELECT id, nullif(name, '') AS name, is_potentially_hazardous_asteroid,
       if(isnan(estimated_diameter_min_km), NULL, estimated_diameter_min_km)
           AS estimated_diameter_min_km,
       if(isnan(estimated_diameter_max_km), NULL, estimated_diameter_max_km)
           AS estimated_diameter_max_km,
       if(isnan(relative_velocity_km_sec), NULL, relative_velocity_km_sec)
           AS relative_velocity_km_sec,
       if(isnan(miss_distance_km), NULL, miss_distance_km)
           AS miss_distance_km,
       searching_date
FROM approach_loads
