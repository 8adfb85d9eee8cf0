SELECT location_key, sales_month, revenue,
       sum(revenue) OVER (PARTITION BY location_key ORDER BY sales_month) AS revenue_to_date
FROM (
    -- include plans/drilldown/sql/location_monthly_trends.sql
)
