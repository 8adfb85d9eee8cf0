SELECT line_id, fields[1] AS product_key, fields[2] AS product_id, fields[3] AS product_name,
       fields[4] AS category, fields[5] AS sub_category,
       fields[6]::DECIMAL(18, 4) AS unit_cost, fields[7]::DECIMAL(18, 4) AS standard_price
FROM (
    -- include plans/loading/sql/judged_csv_records.sql
)
WHERE reason IS NULL AND table_name = 'dim_products'
