SELECT order_line_key, update_id, sent_at, is_deleted, versions,
       order_date, customer_key, product_key, location_key, sales_amount, profit_amount
FROM (
    -- include plans/maintenance/sql/winning_line_updates.sql
)
