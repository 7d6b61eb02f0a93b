SELECT CAST(fetched_at AS DATE) AS fetch_date, count(*) AS response_count,
       count(*) FILTER (fetched_at < newest) AS late_count,
       max(epoch_us(newest) - epoch_us(fetched_at)) // 1000000 AS max_delay_seconds
FROM (SELECT fetched_at, max(fetched_at) OVER (ORDER BY response_id) AS newest FROM feed_responses)
GROUP BY fetch_date
