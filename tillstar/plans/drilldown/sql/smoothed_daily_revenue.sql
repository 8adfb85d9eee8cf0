SELECT *, round((avg(revenue) OVER (ORDER BY order_date ROWS 2 PRECEDING))::DECIMAL(38, 6), 2)
              AS moving_average
FROM (SELECT order_date, sum(sales_amount) AS revenue FROM fact_sales GROUP BY ALL)
