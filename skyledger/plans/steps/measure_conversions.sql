-- uses: list_entries
SELECT measure, count(*) AS object_count, count(value) AS number_count,
       min(if(isnan(value), NULL, value)) AS min_value,
       max(if(isnan(value), NULL, value)) AS max_value
FROM list_entries UNPIVOT INCLUDE NULLS (
    value FOR measure IN (estimated_diameter_min_km, estimated_diameter_max_km,
                          relative_velocity_km_sec, miss_distance_km)
)
WHERE kind = 'response'
GROUP BY measure
