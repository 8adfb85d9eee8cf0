SELECT order_line_key,
       round((100 * profit_amount / nullif(sales_amount, 0))::DECIMAL(38, 10), 2)
           AS gross_margin_pct,
       round((sales_amount / nullif(quantity, 0))::DECIMAL(38, 8), 2) AS unit_price
FROM fact_sales
