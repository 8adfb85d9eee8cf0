-- include plans/drilldown/sql/product_totals.sql
ORDER BY revenue DESC NULLS LAST, product_key
