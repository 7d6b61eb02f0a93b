SELECT * FROM price_paid WHERE type IN ('flat', 'terraced')
