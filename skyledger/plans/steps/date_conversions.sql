-- uses: date_keys
SELECT key, count(*) AS n, searching_date FROM date_keys WHERE kind = 'response' GROUP BY ALL
