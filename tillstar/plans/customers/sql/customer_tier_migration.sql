WITH years AS (
    SELECT year(order_date) AS sales_year, customer_key, coalesce(sum(sales_amount), 0) AS revenue
    FROM fact_sales GROUP BY ALL
),
tiled AS (
    SELECT *, ntile(4) OVER (PARTITION BY sales_year ORDER BY revenue DESC, customer_key)
               AS quartile
    FROM years
)
SELECT coalesce(b.quartile, 0) AS from_quartile, coalesce(a.quartile, 0) AS to_quartile,
       count(*) AS customers,
       coalesce(sum(b.revenue), 0) AS revenue_before, coalesce(sum(a.revenue), 0) AS revenue_after
FROM (FROM tiled WHERE sales_year = 2024) b
FULL JOIN (FROM tiled WHERE sales_year = 2025) a USING (customer_key)
GROUP BY ALL
