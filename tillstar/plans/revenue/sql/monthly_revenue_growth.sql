-- Growth is snapped to twelve places before it is compared, as DuckDB divides in floating point.
WITH months AS (
    SELECT date_trunc('month', order_date)::DATE AS sales_month,
           sum(sales_amount) AS amount,
           lag(sum(sales_amount)) OVER by_month AS earlier,
           avg(sum(sales_amount)) OVER (by_month ROWS 2 PRECEDING) AS recent_mean
    FROM fact_sales
    GROUP BY 1
    WINDOW by_month AS (ORDER BY date_trunc('month', order_date)::DATE)
)
SELECT sales_month,
       round(amount, 2) AS total_revenue,
       round(recent_mean::DECIMAL(38, 6), 2) AS rolling_3mo_avg_revenue,
       round(100 * growth, 2) AS mom_growth_pct,
       if(earlier IS NULL, 'First Month On Record',
          CASE sign(amount - earlier) WHEN 1 THEN 'Growth' WHEN -1 THEN 'Decline' ELSE 'Flat' END
       ) AS mom_trend_flag,
       CASE WHEN growth IS NULL THEN 'Tier 5: Baseline (No Prior Data)'
            WHEN growth >= 0.10 THEN 'Tier 1: High Growth'
            WHEN growth >= 0 THEN 'Tier 2: Stable Growth'
            WHEN growth >= -0.10 THEN 'Tier 3: Mild Decline'
            ELSE 'Tier 4: At Risk' END AS growth_performance_tier
FROM (SELECT *, ((amount - earlier) / nullif(earlier, 0))::DECIMAL(30, 12) AS growth FROM months)
ORDER BY sales_month
