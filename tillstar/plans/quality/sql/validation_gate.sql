WITH all_keys AS (
    SELECT 'fact_sales.order_line_key' AS key_checked, order_line_key AS key_value FROM fact_sales
    UNION ALL SELECT 'dim_customers.customer_key', customer_key FROM dim_customers
    UNION ALL SELECT 'dim_products.product_key', product_key FROM dim_products
),
months AS (
    SELECT sum(sales_amount) AS amount FROM fact_sales GROUP BY year(order_date), month(order_date)
),
counts AS (
    SELECT count(*) FILTER (customer_key NOT IN (SELECT customer_key FROM dim_customers))
               AS orphan_customer_key,
           count(*) FILTER (product_key NOT IN (SELECT product_key FROM dim_products))
               AS orphan_product_key,
           count(*) FILTER (location_key NOT IN (SELECT location_key FROM dim_locations))
               AS orphan_location_key,
           count(*) FILTER (order_date NOT IN (SELECT date_key FROM dim_date))
               AS order_date_outside_dim_date,
           count(*) - count(order_date) AS null_order_dates,
           count(*) - count(sales_amount) AS null_sales_amount,
           count(*) - count(profit_amount) AS null_profit_amount,
           count(*) - count(customer_key) AS null_customer_key,
           count(*) - count(product_key) AS null_product_key,
           count(*) FILTER (sales_amount < 0) AS negative_sales_amount,
           (SELECT count(*) FROM (SELECT * FROM all_keys GROUP BY ALL HAVING count(*) > 1))
               AS duplicate_keys,
           (round(sum(sales_amount), 2) IS DISTINCT FROM (SELECT round(sum(amount), 2) FROM months))
               ::BIGINT AS revenue_reconciliation,
           ((SELECT count(*) FROM dim_date) <> 731)::BIGINT + (count(*) = 0)::BIGINT
               + (NOT EXISTS (FROM dim_locations))::BIGINT
               + (NOT EXISTS (FROM dim_products))::BIGINT
               + (NOT EXISTS (FROM dim_customers))::BIGINT AS row_counts,
           ((SELECT count(*) FROM months) <> 24)::BIGINT AS date_coverage
    FROM fact_sales
)
SELECT *, violation_count = 0 AS passed, max(violation_count) OVER () = 0 AS gate_passed
FROM (UNPIVOT counts ON COLUMNS(*) INTO NAME check_name VALUE violation_count)
