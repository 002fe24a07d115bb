-- uses: silver_transactions
WITH keyword_rules (priority, category, keywords) AS (
    VALUES (1, 'Ropa y Accesorios', 'SHIRT|BAG|NECKLACE'),
           (2, 'Electrónica', 'PHONE|CABLE|USB'),
           (3, 'Deportes', 'BALL|BIKE|SPORT'),
           (4, 'Papelería', 'PAPER|PEN|PENCIL')
), named AS (
    SELECT DISTINCT ON (stock_code) stock_code, description
    FROM silver_transactions ORDER BY stock_code, description DESC NULLS LAST
)
SELECT stock_code, description,
       coalesce(arg_min(category, priority), 'Hogar y Decoración') AS category,
       'Global' AS provider_country, true AS is_active
FROM named LEFT JOIN keyword_rules ON regexp_matches(description, keywords)
GROUP BY stock_code, description
