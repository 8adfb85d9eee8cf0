WITH categories AS (SELECT product_key, min(category) AS category FROM dim_products GROUP BY ALL)
SELECT product_key, sum(sales_amount) AS revenue, category,
       rank() OVER (PARTITION BY category ORDER BY sum(sales_amount) DESC NULLS LAST)
           AS rank_in_category
FROM fact_sales LEFT JOIN categories USING (product_key)
GROUP BY product_key, category
