WITH years AS (
    SELECT product_key, year(order_date) AS sales_year, sum(sales_amount) AS revenue,
           lag(sum(sales_amount)) OVER (PARTITION BY product_key ORDER BY year(order_date))
               AS previous_revenue,
           (revenue / nullif(previous_revenue, 0) - 1)::DECIMAL(30, 12) AS growth
    FROM fact_sales GROUP BY 1, 2
)
SELECT * EXCLUDE (growth),
       CASE WHEN growth >= 0.15 THEN 'Accelerating' WHEN growth >= 0 THEN 'Steady'
            WHEN growth < 0 THEN 'Declining' ELSE 'No Prior Year Data' END AS yoy_trend_flag
FROM years
