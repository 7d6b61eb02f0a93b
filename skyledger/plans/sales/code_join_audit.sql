WITH streets AS (
    SELECT street, (SELECT count(*) FROM area_codes WHERE name = street) AS code_rows,
           count(*) AS sale_count, CAST(coalesce(sum(price), 0) AS BIGINT) AS price_sum
    FROM price_paid
    WHERE type IN ('flat', 'terraced')
    GROUP BY street
)
SELECT *, price_sum * (code_rows - 1) AS excess_price FROM streets WHERE code_rows <> 1
