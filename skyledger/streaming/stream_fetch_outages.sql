WITH failures AS (
    SELECT start_date, end_date, fetched_at,
           fetched_at - lag(fetched_at) OVER (PARTITION BY start_date, end_date ORDER BY fetched_at)
               AS pause
    FROM feed_responses
    WHERE http_status IS DISTINCT FROM 200
),
numbered AS (
    SELECT *, count(*) FILTER (pause > INTERVAL 30 MINUTE)
                  OVER (PARTITION BY start_date, end_date ORDER BY fetched_at) AS outage
    FROM failures
)
SELECT start_date, end_date, min(fetched_at) AS first_failed_at, max(fetched_at) AS last_failed_at,
       count(*) AS failure_count
FROM numbered
GROUP BY start_date, end_date, outage
