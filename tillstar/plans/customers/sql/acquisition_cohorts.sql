WITH acquired AS (
    SELECT customer_key, min(first_order_date) AS since FROM dim_customers GROUP BY ALL
),
periods AS (
    SELECT grain, date_trunc(grain, since)::DATE AS cohort, count(*) AS new_customers
    FROM (SELECT since, unnest(['month', 'quarter', 'year']) AS grain FROM acquired)
    WHERE since IS NOT NULL
    GROUP BY ALL
)
SELECT *, (sum(new_customers) OVER (PARTITION BY grain ORDER BY cohort))::BIGINT
           AS customers_to_date
FROM periods
