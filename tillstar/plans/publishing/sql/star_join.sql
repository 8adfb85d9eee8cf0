SELECT * EXCLUDE (date_key)
FROM fact_sales
LEFT JOIN (SELECT customer_key, min(COLUMNS(* EXCLUDE customer_key)) FROM dim_customers GROUP BY 1)
    USING (customer_key)
LEFT JOIN (SELECT product_key, min(COLUMNS(* EXCLUDE product_key)) FROM dim_products GROUP BY 1)
    USING (product_key)
LEFT JOIN (SELECT location_key, min(COLUMNS(* EXCLUDE location_key)) FROM dim_locations GROUP BY 1)
    USING (location_key)
LEFT JOIN dim_date ON date_key = order_date
