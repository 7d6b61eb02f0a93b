-- Every key of every date map, with its list and its first fault.
-- uses: date_maps
WITH written AS (
    SELECT kind, document_id, sent_at,
           unnest(json_keys(date_map)) AS key,
           unnest(json_extract(date_map, '$.*')) AS list,
           CAST(generate_subscripts(json_keys(date_map), 1) - 1 AS INTEGER) AS date_pos
    FROM date_maps
    WHERE fault IS NULL
)
SELECT *,
       CASE WHEN key SIMILAR TO '\d{4}-\d\d?-\d\d?' THEN TRY_CAST(key AS DATE) END
           AS searching_date,
       CASE WHEN date_pos > min(date_pos) OVER (PARTITION BY kind, document_id, key)
                THEN 'repeated_date'
            WHEN searching_date IS NULL THEN 'bad_date'
            WHEN json_type(list) IS DISTINCT FROM 'ARRAY' THEN 'bad_list' END AS fault
FROM written
