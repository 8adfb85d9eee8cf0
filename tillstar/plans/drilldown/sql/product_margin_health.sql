WITH sold AS (
    -- include plans/drilldown/sql/product_totals.sql
)
SELECT * EXCLUDE (margin),
       CASE WHEN margin >= 0.25 THEN 'Healthy Margin' WHEN margin >= 0.10 THEN 'Watch List'
            WHEN margin >= 0 THEN 'Thin Margin' ELSE 'Loss-Making' END AS margin_health_flag
FROM (SELECT *, (profit / nullif(revenue, 0))::DECIMAL(30, 12) AS margin FROM sold)
