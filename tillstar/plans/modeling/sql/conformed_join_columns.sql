SELECT row_id, customer_no::TEXT AS customer_id, sku AS product_id,
       (ordered_at AT TIME ZONE 'UTC')::DATE AS order_date,
       (shipped_at AT TIME ZONE 'UTC')::DATE AS ship_date
FROM order_export
