SELECT batch_id, row_no,
       nullif(miss_distance_km / nullif(relative_velocity_km_sec, 0), 'NaN') / 3600
           AS collision_hours
FROM approach_loads
