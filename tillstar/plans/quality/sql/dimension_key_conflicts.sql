WITH versions AS (
    SELECT 'dim_customers' AS dimension, customer_key AS key_value,
           ['customer_id', 'customer_name', 'segment', 'first_order_date', 'customer_since_days']
               AS names,
           [customer_id, customer_name, segment, first_order_date::TEXT, customer_since_days::TEXT]
               AS cells
    FROM dim_customers
    UNION ALL
    SELECT 'dim_products', product_key,
           ['product_id', 'product_name', 'category', 'sub_category', 'unit_cost',
               'standard_price'],
           [product_id, product_name, category, sub_category, unit_cost::TEXT, standard_price::TEXT]
    FROM dim_products
    UNION ALL
    SELECT 'dim_locations', location_key,
           ['country', 'region', 'state', 'city', 'postal_code', 'market'],
           [country, region, state, city, postal_code, market]
    FROM dim_locations
),
repeated AS (
    SELECT dimension, key_value, names, count(*) AS occurrences, list(DISTINCT cells) AS variants
    FROM versions GROUP BY ALL HAVING count(*) > 1
),
uses AS (
    SELECT unnest(['dim_customers', 'dim_products', 'dim_locations']) AS dimension,
           unnest([customer_key, product_key, location_key]) AS key_value
    FROM fact_sales
)
SELECT dimension, key_value, occurrences, len(variants) AS distinct_rows,
       coalesce(array_to_string(
           list_filter(names, lambda name, i:
               len(list_filter(variants, lambda v: v[i] IS DISTINCT FROM variants[1][i])) > 0),
           ','), '') AS differing_columns,
       (SELECT count(*) FROM uses u WHERE u.dimension = r.dimension AND u.key_value = r.key_value)
           AS fact_lines
FROM repeated r
