SELECT count(*) AS order_count, round(avg(lines)::DECIMAL(38, 8), 2) AS avg_lines,
       max(lines) AS most_lines, round(avg(amount)::DECIMAL(38, 8), 2) AS avg_order_value
FROM (
    SELECT count(*) AS lines, sum(sales_amount) AS amount
    FROM fact_sales WHERE order_id IS NOT NULL GROUP BY order_id
)
