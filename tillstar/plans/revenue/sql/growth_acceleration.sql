WITH categories AS (SELECT product_key, min(category) AS category FROM dim_products GROUP BY ALL),
sold AS (
    SELECT category, date_trunc('month', order_date)::DATE AS sales_month,
           sum(sales_amount) AS amount
    FROM fact_sales LEFT JOIN categories USING (product_key)
    WHERE order_date IN (SELECT date_key FROM dim_date)
    GROUP BY ALL
),
grid AS (
    SELECT c.category, m.sales_month, coalesce(sold.amount, 0) AS amount
    FROM (SELECT DISTINCT category FROM sold) c
    JOIN (SELECT DISTINCT date_trunc('month', date_key)::DATE AS sales_month FROM dim_date) m
        ON true
    LEFT JOIN sold
        ON sold.category IS NOT DISTINCT FROM c.category AND sold.sales_month = m.sales_month
),
rates AS (
    SELECT *,
           amount / nullif(max(amount) OVER month_ago, 0) - 1 AS monthly,
           amount / nullif(max(amount) OVER year_ago, 0) - 1 AS yearly
    FROM grid
    WINDOW series AS (PARTITION BY category
        ORDER BY date_diff('month', DATE '2000-01-01', sales_month)),
           month_ago AS (series RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING),
           year_ago AS (series RANGE BETWEEN 12 PRECEDING AND 12 PRECEDING)
),
changes AS (
    SELECT *, (monthly - lag(monthly) OVER (PARTITION BY category ORDER BY sales_month))
              ::DECIMAL(30, 12) AS change
    FROM rates
)
SELECT category, sales_month, round(amount, 2) AS revenue,
       round((100 * monthly)::DECIMAL(38, 10), 2) AS mom_growth_pct,
       round((100 * yearly)::DECIMAL(38, 10), 2) AS yoy_growth_pct,
       round(100 * change, 2) AS acceleration_points,
       CASE sign(change) WHEN 1 THEN 'Accelerating' WHEN -1 THEN 'Decelerating'
                         WHEN 0 THEN 'Constant' END AS pace
FROM changes
