-- Every response and snapshot with its date map, or the reason why it has none.
WITH documents AS (
    SELECT 'response' AS kind, response_id AS document_id, fetched_at AS sent_at, body AS text,
           '$.near_earth_objects' AS path
    FROM feed_responses
    UNION ALL
    SELECT 'snapshot', file_id, written_at, content, '$' FROM snapshot_files
)
SELECT kind, document_id, sent_at,
       CASE WHEN json_valid(text) THEN json_extract(text, path) END AS date_map,
       CASE WHEN json_valid(text) IS NOT TRUE THEN 'bad_json'
            WHEN json_type(date_map) IS DISTINCT FROM 'OBJECT' THEN 'no_envelope' END AS fault
FROM documents
