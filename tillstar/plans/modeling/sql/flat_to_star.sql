WITH used AS (
    -- include plans/modeling/sql/placeable_export_rows.sql
)
SELECT concat(order_no, '-', row_id) AS order_line_key, order_date, dayname(order_date) AS day_name,
       customer_no::TEXT AS customer_id,
       first_value(customer_name) OVER customer_latest AS customer_name,
       first_value(segment) OVER customer_latest AS segment,
       sku AS product_id, first_value(category) OVER sku_latest AS category,
       state, city, postal_code, amount AS sales_amount, profit AS profit_amount
FROM used
WINDOW customer_latest AS (PARTITION BY customer_no ORDER BY ordered_at DESC, row_id DESC),
       sku_latest AS (PARTITION BY sku ORDER BY ordered_at DESC, row_id DESC)
