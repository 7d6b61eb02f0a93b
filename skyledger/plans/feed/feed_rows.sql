-- The approach rows of the well-formed responses, numbered in fetch and document order.
-- uses: list_entries, document_faults
SELECT document_id AS response_id, sent_at AS fetched_at, *,
       row_number() OVER (ORDER BY sent_at, document_id, date_pos, object_pos) AS arrival,
       coalesce(max(length(name)) OVER (PARTITION BY document_id), 0) <= 256 AS loadable
FROM list_entries ANTI JOIN document_faults USING (kind, document_id)
WHERE kind = 'response'
