WITH buyers AS (
    SELECT customer_key, max(max(order_date)) OVER () - max(order_date) AS recency_days,
           count(DISTINCT order_id) AS total_orders, coalesce(sum(sales_amount), 0) AS revenue
    FROM fact_sales GROUP BY customer_key
)
SELECT *,
       1 + 4 * (rank() OVER (ORDER BY recency_days) - 1) // count(*) OVER () AS r_score,
       1 + 4 * (rank() OVER (ORDER BY total_orders DESC) - 1) // count(*) OVER () AS f_score,
       1 + 4 * (rank() OVER (ORDER BY revenue DESC) - 1) // count(*) OVER () AS m_score
FROM buyers
