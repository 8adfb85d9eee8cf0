WITH categories AS (SELECT product_key, min(category) AS category FROM dim_products GROUP BY ALL),
totals AS (
    SELECT category, sum(sales_amount) AS amount,
           (sum(profit_amount) / nullif(sum(sales_amount), 0))::DECIMAL(30, 12) AS margin,
           sum(sales_amount) FILTER (year(order_date) = 2024) AS earlier,
           sum(sales_amount) FILTER (year(order_date) = 2025) AS later
    FROM fact_sales JOIN categories USING (product_key)
    GROUP BY ALL
)
SELECT category, round(amount, 2) AS revenue, round(100 * margin, 2) AS gross_margin_pct,
       CASE WHEN margin >= 0.25 THEN 'Healthy Margin' WHEN margin >= 0.10 THEN 'Watch List'
            WHEN margin >= 0 THEN 'Thin Margin' ELSE 'Loss-Making' END AS margin_health_flag,
       round((100 * (later - earlier) / nullif(earlier, 0))::DECIMAL(38, 10), 2) AS yoy_growth_pct
FROM totals
WHERE category IS NOT NULL AND margin IS NOT NULL
ORDER BY margin, category
LIMIT 1
