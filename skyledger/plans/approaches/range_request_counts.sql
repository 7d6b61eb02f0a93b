SELECT request_id, count(id) AS match_count,
       count(*) FILTER (is_potentially_hazardous_asteroid) AS potentially_hazardous_count
FROM range_requests LEFT JOIN asteroids
  ON searching_date >= start_date AND searching_date < end_date
 AND miss_distance_km >= from_km AND miss_distance_km < if(isnan(to_km), NULL, to_km)
GROUP BY request_id
