WITH lines AS (
    SELECT *, date_trunc('month', order_date)::DATE AS sales_month
    FROM (
        -- include plans/publishing/sql/star_join.sql
    )
)
SELECT grouping(sales_month, category, region, segment) AS rolled_up,
       sales_month, category, region, segment, count(*) AS line_count,
       count(DISTINCT order_id) AS order_count, count(DISTINCT customer_key) AS customer_count,
       sum(sales_amount) AS revenue, sum(profit_amount) AS profit
FROM lines
GROUP BY CUBE (sales_month, category, region, segment)
HAVING count(*) > 0
