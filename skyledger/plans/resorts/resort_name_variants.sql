SELECT state, lower(regexp_replace(trim(resort_name, ' '), ' +', ' ', 'g')) AS plain_name,
       count(*) AS variant_count, CAST(sum(listings) AS BIGINT) AS listing_count,
       first(resort_name ORDER BY listings DESC, resort_name) AS usual_name
FROM (SELECT state, resort_name, count(*) AS listings FROM resorts GROUP BY ALL)
WHERE plain_name <> ''
GROUP BY state, plain_name
HAVING variant_count > 1
