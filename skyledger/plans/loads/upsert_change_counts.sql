-- uses: table_versions
WITH effects AS (
    SELECT batch_id,
           CASE WHEN lag(arrival) OVER history IS NULL THEN 'inserted'
                WHEN lag(contents) OVER history IS DISTINCT FROM contents THEN 'updated'
                ELSE 'unchanged' END AS effect
    FROM table_versions
    WINDOW history AS (PARTITION BY id, searching_date ORDER BY arrival)
)
SELECT batch_id, if(count(effect) > 0, 'loaded', 'refused') AS status,
       count(*) FILTER (effect = 'inserted') AS inserted,
       count(*) FILTER (effect = 'updated') AS updated,
       count(*) FILTER (effect = 'unchanged') AS unchanged
FROM (SELECT DISTINCT batch_id FROM approach_loads) LEFT JOIN effects USING (batch_id)
GROUP BY batch_id
