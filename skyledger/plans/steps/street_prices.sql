-- uses: flats_and_terraces
SELECT street, count(*) AS sale_count, CAST(sum(price) AS BIGINT) AS price_sum
FROM flats_and_terraces
GROUP BY street
