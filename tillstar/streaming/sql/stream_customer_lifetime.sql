SELECT customer_key, count(DISTINCT order_id) AS total_orders,
       sum(sales_amount) AS lifetime_revenue, sum(profit_amount) AS lifetime_profit,
       round((lifetime_revenue / nullif(total_orders, 0))::DECIMAL(38, 8), 2) AS avg_order_value,
       min(order_date) AS first_purchase_date, max(order_date) AS last_purchase_date
FROM fact_sales
GROUP BY customer_key
