SELECT * FROM fact_sales WHERE sales_amount IS NULL
