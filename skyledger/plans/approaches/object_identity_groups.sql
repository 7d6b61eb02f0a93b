WITH RECURSIVE designated AS (
    SELECT DISTINCT id, nullif(regexp_extract(name, '\(([^()]+)\) *$', 1), '') AS designation
    FROM (SELECT id, name FROM asteroids UNION ALL SELECT id, name FROM approach_loads)
    WHERE id IS NOT NULL
),
links AS (
    SELECT a.id AS other, b.id AS next FROM designated a JOIN designated b USING (designation)
),
reachable(id, other) AS (
    SELECT id, id FROM designated
    UNION
    SELECT id, next FROM reachable JOIN links USING (other)
)
SELECT id, min(other) AS group_id, count(DISTINCT other) AS group_size
FROM reachable
GROUP BY id
