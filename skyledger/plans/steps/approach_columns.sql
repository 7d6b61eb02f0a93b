-- uses: feed_flatten
SELECT * EXCLUDE (response_id, date_pos, object_pos) FROM feed_flatten
