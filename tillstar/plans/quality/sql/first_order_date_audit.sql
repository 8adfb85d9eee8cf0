WITH recorded AS (
    SELECT customer_key, min(first_order_date) AS recorded_date FROM dim_customers GROUP BY ALL
),
purchased AS (
    SELECT customer_key, min(order_date) AS first_purchase_date FROM fact_sales GROUP BY ALL
)
FROM (
    SELECT *,
           CASE WHEN recorded_date IS NULL THEN if(first_purchase_date IS NULL, NULL, 'missing')
                WHEN first_purchase_date < recorded_date THEN 'too_late'
                WHEN first_purchase_date = recorded_date THEN NULL
                WHEN recorded_date IN (SELECT date_key FROM dim_date) THEN 'unconfirmed'
           END AS finding,
           first_purchase_date - recorded_date AS days_off
    FROM recorded LEFT JOIN purchased USING (customer_key)
)
WHERE finding IS NOT NULL
