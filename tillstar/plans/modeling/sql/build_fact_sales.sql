WITH used AS (
    -- include plans/modeling/sql/placeable_export_rows.sql
)
SELECT concat(order_no, '-', row_id) AS order_line_key, order_no AS order_id, order_date,
       (shipped_at AT TIME ZONE 'UTC')::DATE AS ship_date, ordered_at AS order_timestamp,
       left(sha256(length(customer_no::TEXT) || ':' || customer_no::TEXT), 32) AS customer_key,
       left(sha256(length(sku) || ':' || sku), 32) AS product_key,
       left(sha256(array_to_string(list_transform([country, region, state, city, postal_code,
           market],
           lambda part: coalesce(length(part) || ':' || part, '-')), '')), 32) AS location_key,
       ship_mode, quantity, amount AS sales_amount, discount AS discount_pct,
       profit AS profit_amount
FROM used
