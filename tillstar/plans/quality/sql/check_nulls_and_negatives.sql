SELECT count(*) - count(order_date) AS null_order_dates,
       count(*) - count(sales_amount) AS null_sales_amount,
       count(*) - count(profit_amount) AS null_profit_amount,
       count(*) - count(customer_key) AS null_customer_key,
       count(*) - count(product_key) AS null_product_key,
       count(*) FILTER (sales_amount < 0) AS negative_sales_amount
FROM fact_sales
