SELECT date_trunc('month', order_date)::DATE AS sales_month,
       sum(sales_amount - profit_amount) AS cost_of_goods,
       round(100 * max(discount_pct) FILTER (discount_pct BETWEEN 0 AND 1), 2)
           AS deepest_discount_pct
FROM fact_sales GROUP BY ALL
