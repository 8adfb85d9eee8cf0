SELECT first_order_date, customer_key, customer_name FROM dim_customers ORDER BY ALL NULLS FIRST
