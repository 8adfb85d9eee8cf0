WITH trends AS (
    -- include plans/drilldown/sql/location_monthly_trends.sql
)
SELECT sales_month,
       CASE WHEN growth IS NULL THEN 'Tier 5: Baseline (No Prior Data)'
            WHEN growth >= 0.10 THEN 'Tier 1: High Growth'
            WHEN growth >= 0 THEN 'Tier 2: Stable Growth'
            WHEN growth >= -0.10 THEN 'Tier 3: Mild Decline'
            ELSE 'Tier 4: At Risk' END AS growth_performance_tier,
       count(*) AS locations
FROM (SELECT *, (revenue / nullif(previous_revenue, 0) - 1)::DECIMAL(30, 12) AS growth FROM trends)
GROUP BY ALL
