SELECT response_id,
       first(response_id) OVER (PARTITION BY body ORDER BY fetched_at, response_id)
           AS first_response_id,
       count(*) OVER (PARTITION BY body) AS landing_count, strlen(body) AS body_bytes
FROM feed_responses
WHERE http_status = 200 AND body <> ''
QUALIFY response_id <> first_response_id
