SELECT table_name, column_name, ordinal_position::BIGINT AS position,
       CASE regexp_extract(data_type, '[A-Z]+') WHEN 'VARCHAR' THEN 'STRING'
            WHEN 'BIGINT' THEN 'INTEGER' WHEN 'DECIMAL' THEN 'NUMERIC'
            ELSE regexp_extract(data_type, '[A-Z]+') END AS data_type,
       ordinal_position = 1 OR table_name = 'fact_sales'
           AND column_name IN ('order_date', 'customer_key', 'product_key', 'location_key')
               AS required,
       0::BIGINT AS row_count
FROM information_schema.columns
WHERE table_name IN ('dim_date', 'dim_locations', 'dim_products', 'dim_customers', 'fact_sales')
