SELECT unnest(['dim_date', 'dim_locations', 'dim_products', 'dim_customers', 'fact_sales'])
           AS table_name,
       unnest([(SELECT count(*) FROM dim_date), (SELECT count(*) FROM dim_locations),
               (SELECT count(*) FROM dim_products), (SELECT count(*) FROM dim_customers),
               (SELECT count(*) FROM fact_sales)]) AS row_count
