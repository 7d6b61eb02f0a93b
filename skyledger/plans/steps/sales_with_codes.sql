-- uses: flats_and_terraces
SELECT sale_id, street, price, code FROM flats_and_terraces JOIN area_codes ON street = name
