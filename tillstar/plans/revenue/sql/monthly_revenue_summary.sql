SELECT *,
       lag(total_revenue) OVER by_month AS prev_month_revenue,
       lead(total_revenue) OVER by_month AS next_month_revenue
FROM (
    SELECT date_trunc('month', order_date)::DATE AS sales_month, sum(sales_amount) AS total_revenue,
           sum(profit_amount) AS total_profit, count(DISTINCT order_id) AS order_count
    FROM fact_sales GROUP BY ALL
)
WINDOW by_month AS (ORDER BY sales_month)
