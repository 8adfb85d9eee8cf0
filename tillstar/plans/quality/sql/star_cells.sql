-- Every value of the five tables as text, under its table and column.
SELECT 'dim_date' AS table_name, * FROM (SELECT COLUMNS(*)::TEXT FROM dim_date)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'dim_locations', * FROM (SELECT COLUMNS(*)::TEXT FROM dim_locations)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'dim_products', * FROM (SELECT COLUMNS(*)::TEXT FROM dim_products)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'dim_customers', * FROM (SELECT COLUMNS(*)::TEXT FROM dim_customers)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'fact_sales', * FROM (SELECT COLUMNS(*)::TEXT FROM fact_sales)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
