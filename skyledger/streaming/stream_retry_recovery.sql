SELECT failure.response_id, failure.fetched_at,
       success.response_id AS recovery_id, success.fetched_at AS recovered_at
FROM feed_responses failure LEFT JOIN feed_responses success
  ON success.http_status = 200
 AND success.start_date = failure.start_date AND success.end_date = failure.end_date
 AND success.fetched_at > failure.fetched_at
 AND success.fetched_at <= failure.fetched_at + INTERVAL 1 HOUR
WHERE failure.http_status IS DISTINCT FROM 200
QUALIFY row_number() OVER (PARTITION BY failure.response_id ORDER BY recovered_at, recovery_id) = 1
