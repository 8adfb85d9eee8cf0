WITH members AS (
    SELECT customer_key, date_trunc('month', min(first_order_date))::DATE AS cohort
    FROM dim_customers GROUP BY customer_key HAVING count(first_order_date) > 0
),
sizes AS (SELECT cohort, count(*) AS size FROM members GROUP BY ALL),
costs AS (
    SELECT date_trunc('month', spend_date)::DATE AS cohort, sum(amount) AS spend
    FROM (SELECT DISTINCT * FROM marketing_spend) WHERE spend_date IS NOT NULL GROUP BY ALL
)
SELECT cohort, spend, coalesce(size, 0) AS new_customers,
       round((spend / nullif(size, 0))::DECIMAL(38, 8), 2) AS cac
FROM costs FULL JOIN sizes USING (cohort)
