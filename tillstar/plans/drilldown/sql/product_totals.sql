SELECT product_key, sum(sales_amount) AS revenue, sum(profit_amount) AS profit
FROM fact_sales GROUP BY ALL
