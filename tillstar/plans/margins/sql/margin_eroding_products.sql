WITH categories AS (SELECT product_key, min(category) AS category FROM dim_products GROUP BY ALL),
years AS (
    SELECT product_key, year(order_date) AS sales_year, sum(sales_amount) AS revenue,
           sum(profit_amount) / sum(sales_amount) AS margin
    FROM fact_sales GROUP BY ALL HAVING sum(sales_amount) > 0
),
losses AS (
    SELECT category, product_key, round(a.revenue, 2) AS revenue_after,
           round((100 * b.margin)::DECIMAL(38, 10), 2) AS margin_before_pct,
           round((100 * a.margin)::DECIMAL(38, 10), 2) AS margin_after_pct,
           round(((b.margin - a.margin) * a.revenue)::DECIMAL(38, 8), 2) AS profit_lost
    FROM years b JOIN years a USING (product_key) LEFT JOIN categories USING (product_key)
    WHERE b.sales_year = 2024 AND a.sales_year = 2025
)
SELECT category,
       row_number() OVER (PARTITION BY category ORDER BY profit_lost DESC, product_key) AS position,
       * EXCLUDE (category)
FROM losses
WHERE profit_lost > 0
QUALIFY position <= 10
