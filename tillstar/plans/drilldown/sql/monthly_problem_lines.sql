SELECT date_trunc('month', order_date)::DATE AS sales_month,
       count(*) FILTER (sales_amount < 0) AS refund_lines,
       count(*) FILTER (profit_amount < 0) AS loss_lines,
       count(*) - count(sales_amount) AS lines_without_amount
FROM fact_sales GROUP BY ALL
