-- The category report, over the two tables that it needs of the star built from the export.
WITH used AS (
    -- include plans/modeling/sql/placeable_export_rows.sql
),
kept AS (FROM used WHERE amount >= 0 AND profit IS NOT NULL),
fact_sales AS (
    SELECT sku AS product_key, order_date, amount AS sales_amount, profit AS profit_amount FROM kept
),
dim_products AS (
    SELECT DISTINCT ON (sku) sku AS product_key, category
    FROM kept ORDER BY sku, ordered_at DESC, row_id DESC
)
FROM (
    -- include plans/margins/sql/category_yoy_performance.sql
)
