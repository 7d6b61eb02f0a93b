WITH shares AS (
    SELECT name, code, 1 / count(*) OVER (PARTITION BY name) AS share
    FROM (SELECT DISTINCT name, code FROM area_codes WHERE code IS NOT NULL)
)
SELECT code, sum(price * coalesce(share, 1)) AS allocated_price
FROM price_paid LEFT JOIN shares ON street = name
WHERE type IN ('flat', 'terraced') AND price IS NOT NULL
GROUP BY code
