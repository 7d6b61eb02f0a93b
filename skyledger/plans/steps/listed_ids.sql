-- uses: feed_rows
SELECT response_id, date_pos, object_pos, id,
       CAST(json_array_length(entry, '$.close_approach_data') AS INTEGER) AS approach_count
FROM feed_rows
