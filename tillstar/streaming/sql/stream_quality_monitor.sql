SELECT (sent_at AT TIME ZONE 'UTC')::DATE AS sent_date, count(*) AS updates,
       sum(copies - 1)::BIGINT AS repeats, count(*) FILTER (is_deleted) AS deletions,
       count(*) FILTER (NOT is_deleted AND (order_date IS NULL OR customer_key IS NULL
           OR product_key IS NULL OR location_key IS NULL)) AS missing_required,
       count(*) FILTER (NOT is_deleted AND (
           order_date IS NOT NULL AND order_date NOT IN (SELECT date_key FROM dim_date)
           OR customer_key IS NOT NULL
               AND customer_key NOT IN (SELECT customer_key FROM dim_customers)
           OR product_key IS NOT NULL AND product_key NOT IN (SELECT product_key FROM dim_products)
           OR location_key IS NOT NULL
               AND location_key NOT IN (SELECT location_key FROM dim_locations)
       )) AS orphans,
       count(*) FILTER (NOT is_deleted AND sales_amount + profit_amount IS NULL) AS null_amounts,
       count(*) FILTER (NOT is_deleted AND sales_amount < 0) AS negative_amounts,
       count(*) FILTER (NOT is_deleted
           AND order_date < date_trunc('month', sent_at AT TIME ZONE 'UTC')) AS earlier_month
FROM (SELECT *, count(*) AS copies FROM line_updates GROUP BY ALL)
GROUP BY 1
