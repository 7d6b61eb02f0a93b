SELECT searching_date, a.id AS id_a, b.id AS id_b,
       abs(a.miss_distance_km - b.miss_distance_km) AS distance_gap_km,
       abs(a.relative_velocity_km_sec - b.relative_velocity_km_sec) AS velocity_gap_km_sec
FROM asteroids a JOIN asteroids b USING (searching_date)
WHERE id_a < id_b AND distance_gap_km <= 10 AND velocity_gap_km_sec <= 1e-5
