-- uses: feed_rows, document_faults
WITH listed AS (
    SELECT response_id, id, searching_date,
           arrival = max(arrival) OVER (PARTITION BY id, searching_date) AS is_current
    FROM feed_rows
    WHERE loadable
),
counts AS (
    SELECT response_id, count(DISTINCT (id, searching_date)) AS keys,
           count(*) FILTER (is_current) AS current_keys
    FROM listed
    GROUP BY response_id
),
unloadable AS (
    SELECT document_id AS response_id FROM document_faults WHERE kind = 'response'
    UNION
    SELECT response_id FROM feed_rows WHERE NOT loadable
)
SELECT response_id,
       CASE WHEN refused THEN 'unloadable'
            WHEN current_keys > 0 THEN 'kept' ELSE 'superseded' END AS status,
       if(refused, NULL, coalesce(keys, 0)) AS key_count,
       if(refused, NULL, coalesce(current_keys, 0)) AS current_count
FROM feed_responses
LEFT JOIN counts USING (response_id)
LEFT JOIN (SELECT response_id, true AS refused FROM unloadable) USING (response_id)
