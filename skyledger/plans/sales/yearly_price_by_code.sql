WITH years AS (
    SELECT code, CAST(year(sale_date) AS INTEGER) AS sale_year,
           CAST(sum(if(type = 'flat', price, 0)) AS BIGINT) AS flat_price,
           CAST(sum(if(type = 'terraced', price, 0)) AS BIGINT) AS terraced_price,
           CAST(sum(price) AS BIGINT) AS total_price
    FROM price_paid JOIN area_codes ON street = name
    WHERE type IN ('flat', 'terraced') AND sale_date IS NOT NULL AND price IS NOT NULL
    GROUP BY code, sale_year
)
SELECT later.*,
       (later.total_price - earlier.total_price) / nullif(earlier.total_price, 0) AS year_change
FROM years later LEFT JOIN years earlier
  ON earlier.code IS NOT DISTINCT FROM later.code AND earlier.sale_year = later.sale_year - 1
