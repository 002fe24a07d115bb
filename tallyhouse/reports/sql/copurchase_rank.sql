-- uses: basket_pairs
WITH RECURSIVE arcs AS (
    SELECT unnest([code_a, code_b]) AS giver, unnest([code_b, code_a]) AS taker, pair_baskets
    FROM basket_pairs
), nodes AS (
    SELECT giver AS stock_code, count(*) AS neighbours, sum(pair_baskets) AS strength,
           1 / count(*) OVER () AS even_share
    FROM arcs GROUP BY giver
), scores (iteration, stock_code, score) AS (
    SELECT 0, stock_code, even_share FROM nodes
    UNION ALL
    SELECT iteration + 1, taker, 0.15 * even_share + 0.85 * sum(score * pair_baskets / strength)
    FROM scores JOIN nodes USING (stock_code) JOIN arcs ON giver = stock_code
    WHERE iteration < 20 GROUP BY iteration, taker, even_share
)
SELECT stock_code, neighbours, score AS centrality
FROM scores JOIN nodes USING (stock_code) WHERE iteration = 20
