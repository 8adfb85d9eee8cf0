UNPIVOT (
    SELECT count(*) FILTER (customer_key NOT IN (SELECT customer_key FROM dim_customers))
               AS orphan_customer_key,
           count(*) FILTER (product_key NOT IN (SELECT product_key FROM dim_products))
               AS orphan_product_key,
           count(*) FILTER (location_key NOT IN (SELECT location_key FROM dim_locations))
               AS orphan_location_key,
           count(*) FILTER (order_date NOT IN (SELECT date_key FROM dim_date))
               AS order_date_outside_dim_date
    FROM fact_sales
) ON COLUMNS(*) INTO NAME check_name VALUE violation_count
