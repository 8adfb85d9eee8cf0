WITH used AS (
    -- include plans/modeling/sql/placeable_export_rows.sql
)
SELECT left(sha256(length(customer_no::TEXT) || ':' || customer_no::TEXT), 32) AS customer_key,
       customer_no::TEXT AS customer_id, customer_name, segment,
       min(order_date) OVER (PARTITION BY customer_no) AS first_order_date,
       max(order_date) OVER () - min(order_date) OVER (PARTITION BY customer_no)
           AS customer_since_days
FROM used
QUALIFY row_number() OVER (PARTITION BY customer_no ORDER BY ordered_at DESC, row_id DESC) = 1
