-- uses: feed_rows
SELECT regexp_replace(substr(node.fullkey, 3), '\[\d+\]', '[]', 'g') AS path,
       CASE WHEN node.type = 'VARCHAR' THEN 'string'
            WHEN node.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(node.type) END AS json_type,
       count(*) AS value_count, min(fetched_at) AS first_seen, max(fetched_at) AS last_seen
FROM feed_rows, json_tree(entry) AS node
WHERE node.fullkey <> '$'
GROUP BY 1, 2
