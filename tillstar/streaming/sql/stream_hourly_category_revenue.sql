WITH categories AS (SELECT product_key, min(category) AS category FROM dim_products GROUP BY ALL)
SELECT date_trunc('hour', order_timestamp AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS hour_start,
       category, count(*) AS line_count, sum(sales_amount) AS revenue, sum(profit_amount) AS profit
FROM fact_sales LEFT JOIN categories USING (product_key)
GROUP BY ALL
