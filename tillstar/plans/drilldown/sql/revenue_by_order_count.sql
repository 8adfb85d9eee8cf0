WITH buyers AS (
    SELECT count(DISTINCT order_id) AS total_orders, sum(sales_amount) AS amount
    FROM fact_sales GROUP BY customer_key
),
counts AS (
    SELECT total_orders, count(*) AS customers, sum(amount) AS revenue,
           sum(sum(amount)) OVER () AS whole
    FROM buyers GROUP BY total_orders
)
SELECT * EXCLUDE (whole),
       round((100 * revenue / nullif(whole, 0))::DECIMAL(38, 10), 2) AS revenue_share_pct
FROM counts
