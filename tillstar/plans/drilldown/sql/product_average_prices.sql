SELECT product_key, nullif(sum(quantity), 0)::BIGINT AS net_units,
       round((sum(sales_amount) / net_units)::DECIMAL(38, 8), 2) AS average_price
FROM fact_sales
WHERE quantity IS NOT NULL AND sales_amount IS NOT NULL
GROUP BY product_key
