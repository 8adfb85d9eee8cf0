-- The distinct export rows that have a time, a customer and a product.
SELECT DISTINCT *, (ordered_at AT TIME ZONE 'UTC')::DATE AS order_date
FROM order_export
WHERE ordered_at IS NOT NULL AND customer_no IS NOT NULL AND sku IS NOT NULL
