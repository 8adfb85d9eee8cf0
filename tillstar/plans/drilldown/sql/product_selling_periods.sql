SELECT product_key, min(order_date) AS first_sold, max(order_date) AS last_sold,
       max(order_date) - min(order_date) AS days_on_sale
FROM fact_sales GROUP BY ALL
