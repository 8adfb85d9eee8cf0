WITH months AS (
    SELECT location_key, date_trunc('month', order_date)::DATE AS sales_month,
           sum(sales_amount) AS revenue
    FROM fact_sales GROUP BY ALL
)
SELECT *, lag(revenue) OVER (PARTITION BY location_key ORDER BY sales_month) AS previous_revenue,
       if(previous_revenue IS NULL, 'First Month On Record',
          CASE sign(revenue - previous_revenue) WHEN 1 THEN 'Growth' WHEN -1 THEN 'Decline'
               ELSE 'Flat' END) AS mom_trend_flag
FROM months
