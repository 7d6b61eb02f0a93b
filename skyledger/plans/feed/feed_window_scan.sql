-- uses: feed_days
SELECT response_id, date_pos, searching_date,
       CAST(json_array_length(list) AS INTEGER) AS object_count
FROM feed_days JOIN feed_responses USING (response_id)
WHERE start_date <= DATE '2024-04-26' AND end_date >= DATE '2024-04-23'
  AND searching_date BETWEEN DATE '2024-04-23' AND DATE '2024-04-26'
