WITH buyers AS (
    SELECT customer_name, segment, count(DISTINCT order_id) AS orders, sum(sales_amount) AS amount,
           max(order_date) - min(order_date) AS days_active,
           rank() OVER (PARTITION BY segment ORDER BY sum(sales_amount) DESC NULLS LAST) AS place,
           ntile(4) OVER (ORDER BY sum(sales_amount) DESC NULLS LAST, customer_key,
                                   customer_name NULLS FIRST, segment NULLS FIRST) AS quartile
    FROM fact_sales JOIN dim_customers USING (customer_key)
    GROUP BY customer_key, 1, 2
)
SELECT customer_name, segment, orders AS total_orders, round(amount, 2) AS lifetime_revenue,
       round((amount / nullif(orders, 0))::DECIMAL(38, 8), 2) AS avg_order_value,
       days_active AS customer_tenure_days, place AS revenue_rank_in_segment,
       quartile AS revenue_quartile,
       ['VIP / Champion', 'Loyal Customer', 'Developing Customer', 'At-Risk / Low Engagement']
           [quartile] AS customer_value_tier
FROM buyers
ORDER BY amount DESC NULLS LAST
