WITH judged AS (
    SELECT order_line_key, order_date, customer_key, product_key, location_key,
           sales_amount, profit_amount, copies,
           concat_ws(',',
               if(count(*) OVER (PARTITION BY order_line_key) > 1, 'conflicting_key', NULL),
               if(customer_key IN (SELECT customer_key FROM dim_customers), NULL,
                   'orphan_customer'),
               if(product_key IN (SELECT product_key FROM dim_products), NULL, 'orphan_product'),
               if(location_key IN (SELECT location_key FROM dim_locations), NULL,
                   'orphan_location'),
               if(order_date IN (SELECT date_key FROM dim_date), NULL, 'orphan_date'),
               if(sales_amount IS NULL, 'null_amount', NULL),
               if(profit_amount IS NULL, 'null_profit', NULL),
               if(sales_amount < 0, 'negative_amount', NULL)) AS reasons
    FROM (SELECT *, count(*) AS copies FROM fact_sales GROUP BY ALL)
)
FROM judged WHERE reasons <> ''
