-- uses: list_entries
SELECT entry ->> 'id' AS text, count(*) AS n, id
FROM list_entries
WHERE kind = 'response'
GROUP BY ALL
