SELECT CASE WHEN sales_amount <= 0 THEN if(sales_amount = 0, 'giveaway', 'refund')
            WHEN profit_amount IS NULL THEN 'unknown'
            ELSE if(profit_amount < 0, 'loss', 'covered') END AS outcome,
       count(*) AS line_count, sum(sales_amount) AS revenue
FROM fact_sales GROUP BY ALL
