WITH all_keys AS (
    SELECT 'fact_sales.order_line_key' AS key_checked, order_line_key AS key_value FROM fact_sales
    UNION ALL SELECT 'dim_customers.customer_key', customer_key FROM dim_customers
    UNION ALL SELECT 'dim_products.product_key', product_key FROM dim_products
)
SELECT key_checked, key_value AS order_line_key, count(*) AS occurrences
FROM all_keys GROUP BY ALL HAVING occurrences > 1
