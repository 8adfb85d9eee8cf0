WITH slice AS (
    -- include plans/publishing/sql/default_slice.sql
)
FROM (
    WITH fact_sales AS (FROM slice)
    FROM (
        -- include plans/revenue/sql/monthly_revenue_growth.sql
    )
)
