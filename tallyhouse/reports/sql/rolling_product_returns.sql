-- uses: product_lines
SELECT DISTINCT stock_code, date_id, count(*) OVER recent AS window_lines,
       count(*) FILTER (is_return) OVER recent AS window_return_lines,
       100 * window_return_lines / window_lines AS return_rate_pct,
       sum(amount) OVER recent AS window_net
FROM product_lines
WINDOW recent AS (PARTITION BY stock_code ORDER BY date_id
                  RANGE BETWEEN INTERVAL 27 DAY PRECEDING AND CURRENT ROW)
