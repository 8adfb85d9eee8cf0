-- The newest accepted update of each order line, with the number of its accepted versions.
SELECT *, count(*) OVER (PARTITION BY order_line_key) AS versions
FROM (SELECT DISTINCT * FROM line_updates)
WHERE is_deleted OR (order_date IS NOT NULL AND customer_key IS NOT NULL
                     AND product_key IS NOT NULL AND location_key IS NOT NULL)
QUALIFY row_number() OVER (PARTITION BY order_line_key ORDER BY update_id DESC) = 1
