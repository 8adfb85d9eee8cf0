WITH known AS (
    SELECT customer_key, min(customer_name) AS customer_name, min(segment) AS segment
    FROM dim_customers GROUP BY ALL
)
SELECT customer_key, customer_name, segment, count(DISTINCT order_id) AS total_orders,
       sum(sales_amount) AS lifetime_revenue, sum(profit_amount) AS lifetime_profit,
       min(order_date) AS first_purchase_date, max(order_date) AS last_purchase_date,
       max(order_date) - min(order_date) AS customer_tenure_days
FROM known LEFT JOIN fact_sales USING (customer_key)
GROUP BY ALL
