SELECT code, sale_id, sale_date, type, street, price
FROM price_paid JOIN area_codes ON street = name
WHERE type IN ('flat', 'terraced')
