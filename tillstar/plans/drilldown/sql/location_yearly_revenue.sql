SELECT *, lag(revenue) OVER (PARTITION BY location_key ORDER BY sales_year) AS previous_revenue
FROM (
    SELECT location_key, year(order_date) AS sales_year, sum(sales_amount) AS revenue
    FROM fact_sales GROUP BY ALL
)
