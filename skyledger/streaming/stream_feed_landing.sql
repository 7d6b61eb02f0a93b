-- uses: feed_flatten, document_faults
SELECT response_id, 'landed' AS status, * EXCLUDE (response_id) FROM feed_flatten
UNION ALL BY NAME
SELECT DISTINCT document_id AS response_id, 'quarantined' AS status
FROM document_faults
WHERE kind = 'response'
