SELECT town, type, count(*) AS sale_count, quantile_cont(price, 0.25) AS lower_quartile,
       quantile_cont(price, 0.5) AS median, quantile_cont(price, 0.75) AS upper_quartile
FROM price_paid
WHERE type IN ('flat', 'terraced') AND price IS NOT NULL
GROUP BY town, type
