-- uses: total_price_by_code
SELECT * FROM total_price_by_code
