WITH judged AS (
    -- include plans/loading/sql/judged_csv_records.sql
),
files AS (
    SELECT l.table_name, l.file_name,
           list_position(['dim_date', 'dim_locations', 'dim_products', 'dim_customers',
               'fact_sales'],
                         l.table_name)::BIGINT AS load_order,
           count(j.line_id) AS records, count(reason) AS bad_records,
           sum(TRY_CAST(fields[11] AS DECIMAL(18, 4))) AS amount
    FROM csv_lines l LEFT JOIN judged j ON j.line_id = l.line_id
    GROUP BY ALL
)
SELECT * EXCLUDE (amount), if(bad_records = 0, 'loaded', 'refused') AS status,
       if(bad_records = 0, records, 0) AS rows_loaded,
       if(bad_records = 0, amount, NULL) AS amount_loaded
FROM files
WHERE load_order IS NOT NULL
