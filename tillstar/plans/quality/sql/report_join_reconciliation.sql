WITH lines AS (
    SELECT coalesce(sales_amount, 0) AS amount,
           unnest(['dim_customers', 'dim_products', 'dim_locations', 'dim_date']) AS dimension,
           unnest([(SELECT count(*) FROM dim_customers d WHERE d.customer_key = f.customer_key),
                   (SELECT count(*) FROM dim_products d WHERE d.product_key = f.product_key),
                   (SELECT count(*) FROM dim_locations d WHERE d.location_key = f.location_key),
                   (SELECT count(*) FROM dim_date d WHERE d.date_key = f.order_date)]) AS matches
    FROM fact_sales f
)
SELECT dimension, coalesce(sum(amount), 0) AS fact_revenue,
       count(*) FILTER (matches = 0) AS dropped_lines,
       coalesce(sum(amount) FILTER (matches = 0), 0) AS dropped_revenue,
       coalesce(sum(matches - 1) FILTER (matches > 1), 0)::BIGINT AS extra_lines,
       coalesce(sum(amount * (matches - 1)) FILTER (matches > 1), 0) AS extra_revenue,
       coalesce(sum(amount * matches), 0) AS joined_revenue,
       count(*) FILTER (matches <> 1) = 0 AS reconciled
FROM (SELECT unnest(['dim_customers', 'dim_products', 'dim_locations', 'dim_date']) AS dimension)
LEFT JOIN lines USING (dimension)
GROUP BY dimension
