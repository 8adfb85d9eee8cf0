SELECT *, ntile(4) OVER (ORDER BY revenue DESC NULLS LAST, product_key) AS revenue_quartile
FROM (
    -- include plans/drilldown/sql/product_totals.sql
)
