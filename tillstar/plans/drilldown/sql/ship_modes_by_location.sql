SELECT location_key, ship_mode, count(*) AS line_count, sum(sales_amount) AS revenue
FROM fact_sales GROUP BY ALL
