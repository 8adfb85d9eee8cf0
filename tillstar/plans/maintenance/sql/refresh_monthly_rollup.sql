WITH categories AS (SELECT product_key, min(category) AS category FROM dim_products GROUP BY ALL),
merged AS (
    -- include plans/maintenance/sql/merge_line_updates.sql
)
SELECT date_trunc('month', order_date)::DATE AS sales_month, category,
       count(*) FILTER (NOT later) AS lines_before, count(*) FILTER (later) AS lines_after,
       coalesce(sum(sales_amount) FILTER (NOT later), 0) AS revenue_before,
       coalesce(sum(sales_amount) FILTER (later), 0) AS revenue_after,
       revenue_after - revenue_before AS revenue_change
FROM (SELECT *, false AS later FROM fact_sales UNION ALL SELECT *, true FROM merged)
LEFT JOIN categories USING (product_key)
GROUP BY 1, 2
