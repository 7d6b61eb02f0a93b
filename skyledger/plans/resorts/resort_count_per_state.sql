WITH listed AS (SELECT DISTINCT resort_name, state FROM resorts)
SELECT resort_name, state,
       (SELECT count(DISTINCT r.resort_name) FROM resorts r
        WHERE r.state IS NOT DISTINCT FROM listed.state) AS resort_count_per_state
FROM listed
ORDER BY resort_count_per_state DESC, resort_name NULLS LAST, state NULLS LAST
