WITH totals AS (
    SELECT code, street, CAST(sum(price) AS BIGINT) AS total_price
    FROM price_paid JOIN area_codes ON street = name
    WHERE type IN ('flat', 'terraced') AND price IS NOT NULL
    GROUP BY code, street
)
SELECT code,
       CAST(row_number() OVER (PARTITION BY code ORDER BY total_price DESC, street) AS INTEGER)
           AS place,
       street, total_price,
       total_price / nullif(sum(total_price) OVER (PARTITION BY code), 0) AS code_share
FROM totals
QUALIFY place <= 5
