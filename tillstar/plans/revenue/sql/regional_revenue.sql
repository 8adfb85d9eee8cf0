WITH places AS (
    SELECT location_key, [min(market), min(country), min(region), min(state)] AS areas
    FROM dim_locations GROUP BY location_key
),
lines AS (
    SELECT unnest(['market', 'country', 'region', 'state']) AS level, unnest(areas) AS area, f.*
    FROM fact_sales f LEFT JOIN places USING (location_key)
),
totals AS (
    SELECT level, area, count(DISTINCT order_id) AS order_count,
           sum(sales_amount) AS revenue, sum(profit_amount) AS profit
    FROM lines GROUP BY ALL
)
SELECT * EXCLUDE (whole),
       round((100 * revenue / nullif(whole, 0))::DECIMAL(38, 10), 2) AS revenue_share_pct
FROM (SELECT *, (SELECT sum(sales_amount) FROM fact_sales) AS whole FROM totals)
