WITH placed AS (
    SELECT customer_key, order_id, min(order_date) AS order_date,
           coalesce(sum(sales_amount), 0) AS order_revenue
    FROM fact_sales WHERE order_id IS NOT NULL GROUP BY ALL
)
SELECT customer_key, order_id, order_date, row_number() OVER history AS order_number, order_revenue,
       order_date - lag(order_date) OVER history AS days_since_previous,
       sum(order_revenue) OVER history AS revenue_to_date
FROM placed
WINDOW history AS (PARTITION BY customer_key ORDER BY order_date, order_id)
