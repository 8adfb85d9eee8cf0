SELECT category, sub_category, product_name, product_key, standard_price
FROM dim_products ORDER BY ALL NULLS FIRST
