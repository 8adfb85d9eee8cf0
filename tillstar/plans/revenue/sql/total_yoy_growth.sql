WITH years AS (
    SELECT year(order_date) AS sales_year, sum(sales_amount) AS amount FROM fact_sales GROUP BY ALL
)
SELECT sales_year, round(amount, 2) AS total_revenue,
       round((100 * (amount - earlier) / nullif(earlier, 0))::DECIMAL(38, 10), 2) AS yoy_growth_pct
FROM (SELECT *, lag(amount) OVER (ORDER BY sales_year) AS earlier FROM years)
