WITH categories AS (SELECT product_key, min(category) AS category FROM dim_products GROUP BY ALL),
bands AS (
    SELECT category,
           CASE WHEN discount_pct IS NULL OR discount_pct NOT BETWEEN 0 AND 1 THEN 'unknown'
                WHEN discount_pct = 0 THEN 'none'
                WHEN discount_pct <= 0.15 THEN 'low'
                WHEN discount_pct <= 0.30 THEN 'medium'
                ELSE 'high' END AS discount_band,
           count(*) AS line_count, count(*) FILTER (profit_amount < 0) AS loss_lines,
           sum(sales_amount) AS revenue, sum(profit_amount) AS profit
    FROM fact_sales LEFT JOIN categories USING (product_key)
    GROUP BY ALL
)
SELECT * EXCLUDE (whole),
       round((100 * profit / nullif(revenue, 0))::DECIMAL(38, 10), 2) AS gross_margin_pct,
       round((100 * revenue / nullif(whole, 0))::DECIMAL(38, 10), 2) AS revenue_share_pct
FROM (SELECT *, sum(revenue) OVER (PARTITION BY category) AS whole FROM bands)
