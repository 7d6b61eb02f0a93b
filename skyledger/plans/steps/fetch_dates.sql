SELECT CAST(fetched_at AS DATE) AS run_date, count(*) AS fetch_count FROM feed_responses GROUP BY 1
