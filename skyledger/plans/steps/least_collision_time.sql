-- uses: collision_times
SELECT min(collision_hours) AS min_collision_hours FROM collision_times
