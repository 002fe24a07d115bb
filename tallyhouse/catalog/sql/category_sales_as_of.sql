-- uses: product_lines, catalog_version_history
SELECT month_start, coalesce(v.category, l.category) AS category,
       coalesce(v.provider_country, l.provider_country) AS provider_country,
       count(*) AS line_count, count(*) FILTER (NOT v.is_active) AS inactive_lines,
       sum(amount) AS net_revenue
FROM product_lines l
LEFT JOIN catalog_version_history v
       ON v.stock_code = regexp_replace(l.stock_code, '[\t-\r\x{85}\pZ]', '', 'g')
      AND exact_timestamp >= valid_from AND exact_timestamp < coalesce(valid_to, 'infinity')
GROUP BY 1, 2, 3
