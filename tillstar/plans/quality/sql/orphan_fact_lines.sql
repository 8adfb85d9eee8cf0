FROM (
    SELECT order_line_key, order_date, customer_key, product_key, location_key, sales_amount,
           customer_key NOT IN (SELECT customer_key FROM dim_customers) AS no_customer,
           product_key NOT IN (SELECT product_key FROM dim_products) AS no_product,
           location_key NOT IN (SELECT location_key FROM dim_locations) AS no_location,
           order_date NOT IN (SELECT date_key FROM dim_date) AS no_date
    FROM fact_sales
)
WHERE no_customer OR no_product OR no_location OR no_date
