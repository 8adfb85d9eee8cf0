SELECT count(*) AS line_count, sum(quantity)::BIGINT AS units,
       sum(sales_amount) AS revenue, sum(profit_amount) AS profit
FROM fact_sales
