SELECT *, round((100 * spend / nullif(revenue, 0))::DECIMAL(38, 10), 2) AS spend_pct
FROM (
    SELECT (SELECT sum(sales_amount) FROM fact_sales) AS revenue,
           (SELECT sum(amount) FROM (SELECT DISTINCT * FROM marketing_spend)) AS spend
)
