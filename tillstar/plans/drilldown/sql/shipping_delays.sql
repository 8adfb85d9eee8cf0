SELECT ship_mode, ship_date - order_date AS days_to_ship, count(*) AS line_count
FROM fact_sales GROUP BY ALL
