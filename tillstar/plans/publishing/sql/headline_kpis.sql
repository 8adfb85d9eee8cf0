WITH quartiles AS (
    -- include plans/customers/sql/quartile_revenue_contribution.sql
),
weakest AS (
    -- include plans/margins/sql/weakest_margin_category.sql
),
business AS (
    SELECT sum(sales_amount) AS amount, sum(profit_amount) AS earned,
           count(DISTINCT order_id) AS order_count,
           sum(sales_amount) FILTER (year(order_date) = 2024) AS earlier,
           sum(sales_amount) FILTER (year(order_date) = 2025) AS later
    FROM fact_sales
)
SELECT round(amount, 2) AS revenue, order_count,
       round((100 * earned / nullif(amount, 0))::DECIMAL(38, 10), 2) AS gross_margin_pct,
       round((100 * (later - earlier) / nullif(earlier, 0))::DECIMAL(38, 10), 2) AS yoy_growth_pct,
       q.customers AS top_quartile_customers, q.revenue_share_pct AS top_quartile_share_pct,
       w.category AS weakest_category, w.gross_margin_pct AS weakest_margin_pct
FROM business LEFT JOIN quartiles q ON q.revenue_quartile = 1 LEFT JOIN weakest w ON true
