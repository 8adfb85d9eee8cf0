SELECT *, revenue - lag(revenue) OVER (ORDER BY order_date) AS revenue_change
FROM (SELECT order_date, sum(sales_amount) AS revenue FROM fact_sales GROUP BY ALL)
