-- uses: basket_items
WITH RECURSIVE found (invoice_no, codes) AS (
    SELECT invoice_no, [stock_code] FROM basket_items
    QUALIFY count(*) OVER (PARTITION BY stock_code) >= 20
    UNION ALL
    SELECT invoice_no, list_append(codes, stock_code)
    FROM found JOIN basket_items USING (invoice_no)
    WHERE stock_code > codes[-1] AND len(codes) < 4
    QUALIFY count(*) OVER (PARTITION BY codes, stock_code) >= 20
)
SELECT codes[1] AS code_1, codes[2] AS code_2, codes[3] AS code_3, codes[4] AS code_4,
       len(codes)::INTEGER AS set_size, count(*) AS basket_count,
       100 * count(*) / (SELECT count(DISTINCT invoice_no) FROM basket_items) AS support_pct
FROM found WHERE len(codes) > 1 GROUP BY codes
