WITH regions AS (SELECT location_key, min(region) AS region FROM dim_locations GROUP BY ALL),
lines AS (
    SELECT region, order_date, sales_amount
    FROM fact_sales LEFT JOIN regions USING (location_key)
    WHERE order_date IN (SELECT date_key FROM dim_date)
),
days AS (
    SELECT r.region, date_key, fiscal_year, count(order_date) AS line_count,
           coalesce(sum(sales_amount), 0) AS revenue
    FROM (SELECT DISTINCT region FROM lines) r
    JOIN dim_date ON true
    LEFT JOIN lines ON lines.region IS NOT DISTINCT FROM r.region AND order_date = date_key
    GROUP BY ALL
)
SELECT region, date_key, line_count, revenue,
       sum(revenue) OVER (PARTITION BY region ORDER BY date_key RANGE INTERVAL 27 DAYS PRECEDING)
           AS trailing_28d_revenue,
       sum(revenue) OVER (PARTITION BY region, year(date_key), month(date_key) ORDER BY date_key)
           AS month_to_date,
       sum(revenue) OVER (PARTITION BY region, fiscal_year ORDER BY date_key) AS fiscal_year_to_date
FROM days
