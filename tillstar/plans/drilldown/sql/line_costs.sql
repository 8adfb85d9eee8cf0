SELECT order_line_key, sales_amount AS revenue, sales_amount - profit_amount AS cost_of_goods
FROM fact_sales
