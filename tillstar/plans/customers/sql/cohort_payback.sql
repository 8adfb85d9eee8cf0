WITH members AS (
    SELECT customer_key, date_trunc('month', min(first_order_date))::DATE AS cohort
    FROM dim_customers GROUP BY customer_key HAVING count(first_order_date) > 0
),
sizes AS (SELECT cohort, count(*) AS size FROM members GROUP BY ALL),
costs AS (
    SELECT date_trunc('month', spend_date)::DATE AS cohort, sum(amount) AS spend
    FROM (SELECT DISTINCT * FROM marketing_spend) WHERE spend_date IS NOT NULL GROUP BY ALL
),
months AS (
    SELECT cohort, date_diff('month', cohort, order_date) AS age, sum(profit_amount) AS profit
    FROM fact_sales JOIN members USING (customer_key)
    WHERE order_date >= cohort
    GROUP BY ALL
),
earned AS (SELECT *, sum(profit) OVER (PARTITION BY cohort ORDER BY age) AS so_far FROM months),
cohorts AS (
    SELECT cohort, size AS new_customers, spend,
           (SELECT coalesce(sum(profit), 0) FROM months m WHERE m.cohort = sizes.cohort)
               AS lifetime_profit
    FROM sizes LEFT JOIN costs USING (cohort)
)
SELECT *,
       if(spend > 0, round((lifetime_profit / nullif(spend, 0))::DECIMAL(38, 8), 2), NULL)
           AS profit_to_spend,
       (SELECT min(age) FROM earned e WHERE e.cohort = c.cohort AND c.spend > 0
           AND so_far >= c.spend)
           AS payback_months
FROM cohorts c
