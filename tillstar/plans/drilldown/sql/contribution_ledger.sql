SELECT order_date AS entry_date, sum(profit_amount) AS amount, 'gross profit' AS account
FROM fact_sales GROUP BY order_date
UNION ALL
SELECT spend_date, -sum(amount), 'marketing' FROM (SELECT DISTINCT * FROM marketing_spend)
GROUP BY spend_date
