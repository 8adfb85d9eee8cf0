SELECT line_id, fields[1] AS order_line_key, fields[2] AS order_id, fields[3]::DATE AS order_date,
       fields[4]::DATE AS ship_date, (fields[5] || '+00')::TIMESTAMPTZ AS order_timestamp,
       fields[6] AS customer_key, fields[7] AS product_key, fields[8] AS location_key,
       fields[9] AS ship_mode, fields[10]::BIGINT AS quantity,
       fields[11]::DECIMAL(18, 4) AS sales_amount, fields[12]::DECIMAL(18, 4) AS discount_pct,
       fields[13]::DECIMAL(18, 4) AS profit_amount
FROM (
    -- include plans/loading/sql/judged_csv_records.sql
)
WHERE reason IS NULL AND table_name = 'fact_sales'
