WITH stored AS (
    SELECT customer_key, min(COLUMNS(* EXCLUDE customer_key)) FROM dim_customers GROUP BY 1
),
incoming AS (
    SELECT * EXCLUDE (update_id, sent_at) FROM customer_updates
    QUALIFY row_number() OVER (PARTITION BY customer_key ORDER BY update_id DESC) = 1
),
changed AS (SELECT * FROM incoming EXCEPT SELECT * FROM stored)
SELECT *, if(customer_key IN (SELECT customer_key FROM stored), 'updated', 'inserted') AS action
FROM changed
UNION ALL
SELECT *, 'unchanged' FROM stored WHERE customer_key NOT IN (SELECT customer_key FROM changed)
