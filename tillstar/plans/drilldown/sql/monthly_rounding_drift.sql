SELECT date_trunc('month', order_date)::DATE AS sales_month,
       round(sum(sales_amount), 2) AS reported_revenue,
       sum(round(sales_amount, 2)) AS invoiced_revenue, invoiced_revenue - reported_revenue AS drift
FROM fact_sales GROUP BY 1
