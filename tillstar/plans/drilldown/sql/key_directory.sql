SELECT 'dim_customers' AS dimension, customer_key AS key_value, customer_name AS label
FROM dim_customers
UNION ALL SELECT 'dim_products', product_key, product_name FROM dim_products
UNION ALL SELECT 'dim_locations', location_key, city FROM dim_locations
