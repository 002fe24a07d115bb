-- uses: silver_transactions
WITH RECURSIVE spellings AS (
    SELECT stock_code, description,
           coalesce(sum(unit_price::DECIMAL(38, 4) * quantity), 0) AS revenue
    FROM silver_transactions WHERE stock_code NOT IN ('NONE', '') GROUP BY stock_code, description
), links AS (
    SELECT DISTINCT a.stock_code AS linked_from, b.stock_code AS linked_to
    FROM spellings a JOIN spellings b USING (description) WHERE description <> ''
), reach (stock_code, reached) AS (
    SELECT stock_code, stock_code FROM spellings
    UNION
    SELECT stock_code, linked_to FROM reach JOIN links ON linked_from = reached
)
SELECT reach.stock_code, min(reached) AS group_code, count(DISTINCT reached) AS group_size,
       sum(revenue) AS group_net_revenue
FROM reach JOIN spellings ON spellings.stock_code = reached GROUP BY reach.stock_code
