-- uses: product_lines
WITH lines AS (
    SELECT country, amount,
           EXISTS (FROM exchange_rates r WHERE r.country = l.country AND rate > 0) AS has_rate,
           EXISTS (FROM exchange_rates r
                   WHERE r.country = l.country AND rate > 0 AND rate_date <= date_id) AS is_rated
    FROM product_lines l
), spellings AS (
    SELECT country, has_rate,
           upper(regexp_replace(country, '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g')) AS name,
           count(*) AS line_count, sum(amount) AS net_revenue,
           count(*) FILTER (NOT is_rated) AS unrated_lines,
           sum(if(is_rated, 0, amount)) AS unrated_revenue
    FROM lines GROUP BY country, has_rate
)
SELECT country,
       (SELECT first(country ORDER BY has_rate DESC, line_count DESC, country)
        FROM spellings other WHERE other.name = spellings.name) AS standard_country,
       has_rate, line_count, net_revenue, unrated_lines, unrated_revenue
FROM spellings
