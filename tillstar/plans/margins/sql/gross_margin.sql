WITH categories AS (
    SELECT product_key, min(category) AS category, min(sub_category) AS sub_category
    FROM dim_products GROUP BY ALL
),
levels AS (
    SELECT ['sub_category', 'category', NULL, 'total'][grouping(category, sub_category) + 1]
               AS level,
           category, sub_category, sum(sales_amount) AS revenue, sum(profit_amount) AS profit
    FROM fact_sales LEFT JOIN categories USING (product_key)
    GROUP BY ROLLUP (category, sub_category)
)
SELECT *, round((100 * profit / nullif(revenue, 0))::DECIMAL(38, 10), 2) AS gross_margin_pct
FROM levels
