SELECT date_trunc('month', order_date)::DATE AS sales_month,
       date_trunc('month', ship_date)::DATE AS ship_month, sum(sales_amount) AS revenue
FROM fact_sales GROUP BY ALL
