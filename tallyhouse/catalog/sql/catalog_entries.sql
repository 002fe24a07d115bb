-- The catalogue entries that have a code, under its match form.
SELECT regexp_replace(upper(replace(product_code, 'ß', 'SS')), '[\t-\r\x{85}\pZ]', '', 'g')
           AS stock_code,
       entry_id, product_name, category, provider_country, is_active, updated_at
FROM product_catalog WHERE stock_code <> ''
