SELECT order_date, lead(order_date) OVER (ORDER BY order_date) AS next_order_date,
       next_order_date - order_date - 1 AS idle_days
FROM (SELECT DISTINCT order_date FROM fact_sales)
