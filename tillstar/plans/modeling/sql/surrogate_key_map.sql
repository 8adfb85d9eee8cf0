WITH used AS (
    -- include plans/modeling/sql/placeable_export_rows.sql
)
SELECT *, left(sha256(length(source_id) || ':' || source_id), 32) AS surrogate_key
FROM (
    SELECT 'customer' AS entity, customer_no::TEXT AS source_id FROM used
    UNION SELECT 'product', sku FROM used
)
