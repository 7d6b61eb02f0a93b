-- uses: date_maps, document_faults, feed_rows, incremental_refresh
WITH runs AS (
    SELECT *,
           response_id IN (SELECT document_id FROM document_faults WHERE kind = 'response')
               AS failed,
           response_id IN (SELECT document_id FROM date_maps
                           WHERE kind = 'response' AND fault IS NULL) AS has_date_map
    FROM feed_responses
),
windows AS (
    SELECT start_date, end_date, count(*) AS run_count, count(*) FILTER (failed) AS failed_count,
           last(response_id ORDER BY fetched_at, response_id) FILTER (has_date_map)
               AS snapshot_response_id,
           last(response_id ORDER BY fetched_at, response_id) FILTER (NOT failed)
               AS export_response_id
    FROM runs
    GROUP BY start_date, end_date
)
SELECT *,
       if(export_response_id IS NULL, NULL,
          (SELECT count(*) FROM feed_rows WHERE response_id = export_response_id))
           AS export_row_count,
       (SELECT count(*) FROM incremental_refresh
        WHERE searching_date >= start_date AND searching_date < end_date
          AND miss_distance_km >= 25000000 AND miss_distance_km < 50000000) AS selected_count
FROM windows
