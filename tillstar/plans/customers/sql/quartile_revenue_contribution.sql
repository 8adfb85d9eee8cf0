WITH buyers AS (
    SELECT sum(sales_amount) AS amount,
           ntile(4) OVER (ORDER BY sum(sales_amount) DESC NULLS LAST) AS quartile
    FROM fact_sales JOIN dim_customers USING (customer_key)
    GROUP BY customer_key, customer_name, segment
),
quartiles AS (
    SELECT quartile, count(*) AS customers, sum(amount) AS total, sum(sum(amount)) OVER () AS whole,
           first(sum(amount) / count(*)) OVER (ORDER BY quartile) AS top_mean
    FROM buyers GROUP BY quartile
)
SELECT quartile AS revenue_quartile, customers, round(total, 2) AS revenue,
       round((100 * total / nullif(whole, 0))::DECIMAL(38, 10), 2) AS revenue_share_pct,
       round((total / nullif(customers, 0))::DECIMAL(38, 8), 2) AS revenue_per_customer,
       round((top_mean * customers / nullif(total, 0))::DECIMAL(38, 8), 2)
           AS customers_per_top_customer
FROM quartiles
