-- One row per fault of a response or snapshot.
-- uses: date_maps, date_keys, list_entries
SELECT kind, document_id, fault FROM date_maps WHERE fault IS NOT NULL
UNION ALL
SELECT kind, document_id, fault FROM date_keys WHERE fault IS NOT NULL
UNION ALL
SELECT kind, document_id, fault FROM list_entries WHERE fault IS NOT NULL
