SELECT batch_id, 'null_key' AS rule, count(*) AS n
FROM approach_loads
WHERE id IS NULL OR searching_date IS NULL
GROUP BY batch_id
UNION ALL
SELECT batch_id, 'long_name', count(*)
FROM approach_loads
WHERE length(name) > 256
GROUP BY batch_id
UNION ALL
SELECT batch_id, 'duplicate_key', count(*) - count(DISTINCT (id, searching_date)) AS n
FROM approach_loads
WHERE id IS NOT NULL AND searching_date IS NOT NULL
GROUP BY batch_id
HAVING n > 0
