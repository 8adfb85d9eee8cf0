WITH merged_lines AS (
    SELECT DISTINCT * FROM (
        -- include plans/maintenance/sql/merge_line_updates.sql
    )
),
merged_customers AS (
    -- include plans/maintenance/sql/upsert_dim_customers.sql
),
uncontested AS (FROM merged_lines QUALIFY count(*) OVER (PARTITION BY order_line_key) = 1),
buyers AS (
    SELECT customer_key, customer_name, segment, count(DISTINCT order_id) AS orders,
           sum(sales_amount) AS amount, max(order_date) - min(order_date) AS days_active,
           rank() OVER (PARTITION BY segment ORDER BY sum(sales_amount) DESC) AS place,
           ntile(4) OVER (ORDER BY sum(sales_amount) DESC, customer_key) AS quartile
    FROM uncontested JOIN merged_customers USING (customer_key)
    WHERE sales_amount >= 0 AND profit_amount IS NOT NULL
      AND product_key IN (SELECT product_key FROM dim_products)
      AND location_key IN (SELECT location_key FROM dim_locations)
      AND order_date IN (SELECT date_key FROM dim_date)
    GROUP BY 1, 2, 3
)
SELECT customer_key, customer_name, segment, orders AS total_orders,
       round(amount, 2) AS lifetime_revenue,
       round((amount / nullif(orders, 0))::DECIMAL(38, 8), 2) AS avg_order_value,
       days_active AS customer_tenure_days, place AS revenue_rank_in_segment,
       quartile AS revenue_quartile,
       ['VIP / Champion', 'Loyal Customer', 'Developing Customer', 'At-Risk / Low Engagement']
           [quartile] AS customer_value_tier
FROM buyers
