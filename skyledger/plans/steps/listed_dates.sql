-- uses: feed_days
SELECT response_id, date_pos, key, CAST(json_array_length(list) AS INTEGER) AS object_count
FROM feed_days
