SELECT customer_key, order_line_key, order_date, sales_amount
FROM fact_sales ANTI JOIN dim_customers USING (customer_key)
