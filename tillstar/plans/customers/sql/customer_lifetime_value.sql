WITH known AS (
    SELECT customer_key, min(segment) AS segment, min(first_order_date) AS recorded
    FROM dim_customers GROUP BY ALL
),
buyers AS (
    SELECT customer_key, segment, count(DISTINCT order_id) AS placed, sum(sales_amount) AS amount,
           least(min(recorded), min(order_date)) AS since, max(order_date) AS latest,
           (SELECT max(order_date) FROM fact_sales) AS as_of
    FROM known JOIN fact_sales USING (customer_key)
    GROUP BY customer_key, segment
),
segments AS (
    SELECT segment, count(*) AS customers, sum(placed)::BIGINT AS orders,
           sum(amount) / nullif(sum(placed), 0) AS avg_order_value,
           sum(placed) / sum(as_of - since + 1) AS orders_per_day,
           avg(latest - since + 1) AS lifespan_days
    FROM buyers GROUP BY segment
)
SELECT *, avg_order_value * orders_per_day * lifespan_days AS lifetime_value FROM segments
