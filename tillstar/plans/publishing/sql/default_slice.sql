-- The order lines within the filter that the dashboard opens with.
FROM fact_sales
WHERE order_date BETWEEN DATE '2024-03-15' AND DATE '2025-08-20'
  AND product_key IN (SELECT product_key FROM dim_products WHERE category IN ('Devices', 'Seating'))
