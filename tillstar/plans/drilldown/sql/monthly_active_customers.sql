SELECT date_trunc('month', order_date)::DATE AS sales_month,
       count(DISTINCT customer_key) AS customer_count
FROM fact_sales GROUP BY ALL
