SELECT order_id, count(*) AS line_count, sum(sales_amount) AS revenue
FROM fact_sales WHERE order_id IS NOT NULL GROUP BY ALL HAVING line_count > 1
