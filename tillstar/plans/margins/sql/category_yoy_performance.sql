-- Ratios are snapped to twelve places before any comparison, as DuckDB divides in floating point.
WITH years AS (
    SELECT category, year(order_date) AS sales_year,
           sum(sales_amount) AS amount, sum(profit_amount) AS earned,
           lag(sum(sales_amount)) OVER history AS earlier,
           sum(sum(sales_amount)) OVER history AS so_far
    FROM fact_sales JOIN dim_products USING (product_key)
    GROUP BY 1, 2
    WINDOW history AS (PARTITION BY category ORDER BY year(order_date))
)
SELECT category, sales_year, round(amount, 2) AS category_revenue,
       round(100 * margin, 2) AS gross_margin_pct, round(100 * growth, 2) AS yoy_growth_pct,
       round(so_far, 2) AS cumulative_revenue_to_date,
       CASE WHEN margin >= 0.25 THEN 'Healthy Margin' WHEN margin >= 0.10 THEN 'Watch List'
            WHEN margin >= 0 THEN 'Thin Margin' ELSE 'Loss-Making' END AS margin_health_flag,
       CASE WHEN growth >= 0.15 THEN 'Accelerating' WHEN growth >= 0 THEN 'Steady'
            WHEN growth < 0 THEN 'Declining' ELSE 'No Prior Year Data' END AS yoy_trend_flag
FROM (
    SELECT *, (earned / nullif(amount, 0))::DECIMAL(30, 12) AS margin,
           ((amount - earlier) / nullif(earlier, 0))::DECIMAL(30, 12) AS growth
    FROM years
)
ORDER BY category NULLS FIRST, sales_year
