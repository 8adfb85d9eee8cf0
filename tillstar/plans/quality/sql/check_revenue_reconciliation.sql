WITH months AS (
    SELECT sum(sales_amount) AS amount FROM fact_sales GROUP BY year(order_date), month(order_date)
)
SELECT *, total_from_fact - total_from_monthly_rollup AS difference
FROM (
    SELECT (SELECT round(sum(sales_amount), 2) FROM fact_sales) AS total_from_fact,
           (SELECT round(sum(amount), 2) FROM months) AS total_from_monthly_rollup
)
