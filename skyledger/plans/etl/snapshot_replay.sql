-- uses: list_entries, document_faults
WITH loadable AS (
    SELECT *
    FROM list_entries ANTI JOIN document_faults USING (kind, document_id)
    WHERE kind = 'snapshot'
    QUALIFY coalesce(max(length(name)) OVER (PARTITION BY document_id), 0) <= 256
)
SELECT id, name, is_potentially_hazardous_asteroid, estimated_diameter_min_km,
       estimated_diameter_max_km, relative_velocity_km_sec, miss_distance_km, searching_date
FROM loadable
QUALIFY row_number() OVER (
    PARTITION BY id, searching_date
    ORDER BY sent_at DESC, document_id DESC, date_pos DESC, object_pos DESC
) = 1
