SELECT order_date, count(*) AS line_count FROM fact_sales GROUP BY ALL
