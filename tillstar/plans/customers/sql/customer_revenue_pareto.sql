WITH buyers AS (
    SELECT customer_key, coalesce(sum(sales_amount), 0) AS revenue FROM fact_sales GROUP BY ALL
),
curve AS (
    SELECT customer_key, row_number() OVER best_first AS position, revenue,
           sum(revenue) OVER best_first AS cumulative_revenue,
           sum(revenue) OVER () AS whole, count(*) OVER () AS everyone
    FROM buyers
    WINDOW best_first AS (ORDER BY revenue DESC, customer_key)
)
SELECT * EXCLUDE (whole, everyone),
       round((100 * cumulative_revenue / nullif(whole, 0))::DECIMAL(38, 10), 2)
           AS cumulative_share_pct,
       round((100 * position / nullif(everyone, 0))::DECIMAL(38, 10), 2) AS customer_share_pct
FROM curve
