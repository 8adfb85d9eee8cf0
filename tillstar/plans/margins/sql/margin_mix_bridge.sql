WITH categories AS (SELECT product_key, min(category) AS category FROM dim_products GROUP BY ALL),
totals AS (
    SELECT category,
           coalesce(sum(sales_amount) FILTER (year(order_date) = 2024), 0) AS revenue_before,
           coalesce(sum(sales_amount) FILTER (year(order_date) = 2025), 0) AS revenue_after,
           coalesce(sum(profit_amount) FILTER (year(order_date) = 2024), 0) AS profit_before,
           coalesce(sum(profit_amount) FILTER (year(order_date) = 2025), 0) AS profit_after
    FROM fact_sales LEFT JOIN categories USING (product_key)
    WHERE year(order_date) IN (2024, 2025)
    GROUP BY ALL
),
wholes AS (
    SELECT *, nullif(sum(revenue_before) OVER (), 0) AS all_before,
           nullif(sum(revenue_after) OVER (), 0) AS all_after
    FROM totals
),
points AS (
    SELECT *, 100 * (revenue_after / all_after - revenue_before / all_before)
                  * if(revenue_before = 0, 0, profit_before / revenue_before) AS mix,
           100 * (profit_after / all_after - profit_before / all_before) AS change
    FROM wholes
)
SELECT category, revenue_before, revenue_after, profit_before, profit_after,
       round(mix::DECIMAL(38, 11), 4) AS mix_points,
       round((change - mix)::DECIMAL(38, 11), 4) AS rate_points
FROM points
