-- The date keys of the well-formed responses.
-- uses: date_keys, document_faults
SELECT document_id AS response_id, date_pos, key, searching_date, list
FROM date_keys ANTI JOIN document_faults USING (kind, document_id)
WHERE kind = 'response'
