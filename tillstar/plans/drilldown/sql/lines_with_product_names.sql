WITH listed AS (
    SELECT product_key, min(product_name) AS product_name, min(category) AS category
    FROM dim_products GROUP BY ALL
)
SELECT order_line_key, product_key, product_name, category, sales_amount
FROM fact_sales LEFT JOIN listed USING (product_key)
