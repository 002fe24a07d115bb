WITH listings AS (
    SELECT response_id, fetched_at,
           json_extract(if(json_valid(body), body, '{}'), '$.products[*]') AS products
    FROM catalog_pages WHERE http_status = 200
), records AS (
    SELECT response_id, fetched_at, unnest(products) AS product,
           generate_subscripts(products, 1) AS place
    FROM listings
)
SELECT regexp_replace(upper(product ->> '$.code'), '[\t-\r\x{85}\pZ]', '', 'g') AS stock_code,
       product ->> '$.name' AS product_name, product ->> '$.category' AS category,
       product ->> '$.provider_country' AS provider_country,
       CASE json_type(product, '$.active') WHEN 'BOOLEAN' THEN (product ->> '$.active') = 'true' END
           AS is_active,
       response_id, fetched_at
FROM records WHERE json_type(product, '$.code') = 'VARCHAR' AND stock_code <> ''
QUALIFY row_number() OVER (
    PARTITION BY stock_code ORDER BY fetched_at DESC, response_id DESC, place DESC) = 1
