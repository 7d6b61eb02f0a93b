SELECT code, CAST(sum(price) AS BIGINT) AS total_price
FROM price_paid JOIN area_codes ON street = name
WHERE type IN ('flat', 'terraced')
GROUP BY code
ORDER BY total_price DESC NULLS LAST, code NULLS FIRST
