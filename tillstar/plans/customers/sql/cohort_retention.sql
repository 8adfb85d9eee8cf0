WITH members AS (
    SELECT customer_key, date_trunc('month', min(first_order_date))::DATE AS cohort
    FROM dim_customers GROUP BY customer_key HAVING count(first_order_date) > 0
),
sizes AS (SELECT cohort, count(*) AS size FROM members GROUP BY ALL),
months AS (
    SELECT cohort, date_diff('month', cohort, order_date) AS months_since, size AS cohort_size,
           count(DISTINCT customer_key) AS active_customers, sum(sales_amount) AS revenue
    FROM fact_sales JOIN members USING (customer_key) JOIN sizes USING (cohort)
    WHERE order_date >= cohort
    GROUP BY ALL
)
SELECT * EXCLUDE (revenue),
       round((100 * active_customers / nullif(cohort_size, 0))::DECIMAL(38, 10), 2)
           AS retention_pct,
       revenue
FROM months
