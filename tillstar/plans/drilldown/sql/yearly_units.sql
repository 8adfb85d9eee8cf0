SELECT year(order_date) AS sales_year, sum(quantity)::BIGINT AS units FROM fact_sales GROUP BY ALL
