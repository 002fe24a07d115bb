-- uses: gold_fact_sales
WITH calendar AS (
    SELECT unnest(generate_series(min(date_id), max(date_id), INTERVAL 1 DAY))::DATE AS date_id
    FROM gold_fact_sales
)
SELECT date_id, year(date_id)::INTEGER AS calendar_year,
       quarter(date_id)::INTEGER AS calendar_quarter,
       date_trunc('month', date_id)::DATE AS month_start, week(date_id)::INTEGER AS iso_week,
       isodow(date_id)::INTEGER AS iso_weekday, isodow(date_id) IN (6, 7) AS is_weekend,
       date_id IN (SELECT date_id FROM gold_fact_sales) AS has_trade
FROM calendar
