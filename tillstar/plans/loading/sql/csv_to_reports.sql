-- The loaded tables take the star's names, so that its checks and reports apply to them.
WITH loaded AS MATERIALIZED (
    FROM (
        -- include plans/loading/sql/judged_csv_records.sql
    )
    QUALIFY count(reason) OVER (PARTITION BY table_name, file_name) = 0
),
dim_date AS MATERIALIZED (
    SELECT fields[1]::DATE AS date_key FROM loaded WHERE table_name = 'dim_date'
),
dim_locations AS (SELECT fields[1] AS location_key FROM loaded WHERE table_name = 'dim_locations'),
dim_products AS (
    SELECT fields[1] AS product_key, fields[4] AS category
    FROM loaded WHERE table_name = 'dim_products'
),
dim_customers AS (
    SELECT fields[1] AS customer_key, fields[3] AS customer_name, fields[4] AS segment
    FROM loaded WHERE table_name = 'dim_customers'
),
fact_sales AS MATERIALIZED (
    SELECT fields[1] AS order_line_key, fields[2] AS order_id, fields[3]::DATE AS order_date,
           fields[6] AS customer_key, fields[7] AS product_key, fields[8] AS location_key,
           fields[11]::DECIMAL(18, 4) AS sales_amount, fields[13]::DECIMAL(18, 4) AS profit_amount
    FROM loaded WHERE table_name = 'fact_sales'
),
sizes AS (
    -- include plans/quality/sql/check_row_counts.sql
),
checks AS (
    FROM (
        -- include plans/quality/sql/validation_gate.sql
    )
    WHERE check_name NOT IN ('row_counts', 'date_coverage')
),
reports AS (
    -- include plans/publishing/sql/export_reports_csv.sql
)
SELECT 'load' AS stage, table_name AS item, row_count AS item_count,
       if(table_name = 'fact_sales', (SELECT sum(sales_amount) FROM fact_sales), NULL) AS revenue
FROM sizes
UNION ALL SELECT 'validate', check_name, violation_count, NULL FROM checks
UNION ALL SELECT 'report', report, row_count, revenue::DECIMAL(38, 4) FROM reports
WHERE (SELECT bool_and(passed) FROM checks)
