-- uses: document_faults, feed_rows
WITH faults AS (
    SELECT document_id AS response_id, fault AS reason, count(*) AS n
    FROM document_faults
    WHERE kind = 'response'
    GROUP BY ALL
)
SELECT * FROM faults
UNION ALL
SELECT response_id, 'ok', count(object_pos)
FROM feed_responses ANTI JOIN faults USING (response_id) LEFT JOIN feed_rows USING (response_id)
GROUP BY response_id
