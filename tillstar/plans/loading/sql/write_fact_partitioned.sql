SELECT order_date, count(*) AS line_count, count(DISTINCT customer_key) AS customer_count,
       sum(sales_amount) AS revenue, sum(profit_amount) AS profit
FROM fact_sales GROUP BY ALL
