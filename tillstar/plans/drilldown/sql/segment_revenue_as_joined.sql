SELECT segment, count(*) AS line_count, sum(sales_amount) AS revenue
FROM fact_sales JOIN dim_customers USING (customer_key) GROUP BY ALL
