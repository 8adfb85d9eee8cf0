WITH RECURSIVE ids AS (
    SELECT DISTINCT customer_key,
           translate(trim(customer_id, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                     'abcdefghijklmnopqrstuvwxyz') AS source_id
    FROM (FROM dim_customers UNION ALL BY NAME FROM customer_updates)
),
links AS (
    SELECT DISTINCT a.customer_key AS near, b.customer_key AS far
    FROM ids a JOIN ids b USING (source_id) WHERE source_id <> ''
),
reachable(customer_key, other) AS (
    SELECT customer_key, customer_key FROM ids
    UNION
    SELECT customer_key, far FROM reachable JOIN links ON near = other
),
buyers AS (SELECT customer_key AS other, sum(sales_amount) AS amount FROM fact_sales GROUP BY ALL)
SELECT customer_key, min(other) AS master_key, count(*) AS group_size,
       coalesce(sum(amount), 0) AS group_revenue
FROM reachable LEFT JOIN buyers USING (other)
GROUP BY customer_key
