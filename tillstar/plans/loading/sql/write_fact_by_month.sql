SELECT date_trunc('month', order_date)::DATE AS sales_month, count(*) AS line_count,
       sum(sales_amount) AS revenue, sum(profit_amount) AS profit
FROM fact_sales GROUP BY ALL
