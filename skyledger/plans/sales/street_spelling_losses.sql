WITH lost AS (
    SELECT street, lower(regexp_replace(trim(street, ' '), ' +', ' ', 'g')) AS plain_name,
           count(*) AS sale_count, CAST(coalesce(sum(price), 0) AS BIGINT) AS price_sum
    FROM price_paid ANTI JOIN area_codes ON name = street
    WHERE type IN ('flat', 'terraced')
    GROUP BY street
),
spellings AS (
    SELECT name, lower(regexp_replace(trim(name, ' '), ' +', ' ', 'g')) AS plain_name,
           count(*) AS code_rows
    FROM area_codes
    GROUP BY name
)
SELECT street, first(name ORDER BY code_rows DESC, name) AS code_name, sale_count, price_sum
FROM lost JOIN spellings USING (plain_name)
WHERE plain_name <> ''
GROUP BY street, sale_count, price_sum
