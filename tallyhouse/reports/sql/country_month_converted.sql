-- uses: product_lines
WITH quoted AS (
    SELECT *, (SELECT first(rate ORDER BY rate_date DESC, rate_id DESC) FROM exchange_rates q
               WHERE q.country = l.country AND rate_date <= date_id AND rate > 0) AS rate
    FROM product_lines l
)
SELECT country, month_start, sum(amount) AS net_revenue,
       coalesce(round(sum(amount * rate), 4), 0) AS converted_revenue,
       count(*) - count(rate) AS lines_without_rate
FROM quoted GROUP BY country, month_start
