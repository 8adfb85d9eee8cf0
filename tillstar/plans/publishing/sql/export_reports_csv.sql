SELECT 'monthly_revenue_growth' AS report, count(*) AS row_count, sum(total_revenue) AS revenue
FROM (
    -- include plans/revenue/sql/monthly_revenue_growth.sql
)
UNION ALL
SELECT 'customer_value_segmentation', count(*), sum(lifetime_revenue)
FROM (
    -- include plans/customers/sql/customer_value_segmentation.sql
)
UNION ALL
SELECT 'category_yoy_performance', count(*), sum(category_revenue)
FROM (
    -- include plans/margins/sql/category_yoy_performance.sql
)
