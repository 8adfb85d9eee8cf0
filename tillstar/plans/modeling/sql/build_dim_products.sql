WITH used AS (
    -- include plans/modeling/sql/placeable_export_rows.sql
),
costs AS (
    SELECT sku, sum(amount - profit) / nullif(sum(quantity), 0) AS cost FROM used
    WHERE amount IS NOT NULL AND profit IS NOT NULL AND quantity IS NOT NULL GROUP BY sku
),
prices AS (
    SELECT sku, sum(amount) / nullif(sum(quantity * (1 - discount)), 0) AS price FROM used
    WHERE amount IS NOT NULL AND discount IS NOT NULL AND quantity IS NOT NULL GROUP BY sku
)
SELECT left(sha256(length(sku) || ':' || sku), 32) AS product_key,
       sku AS product_id, product_name, category, sub_category,
       round(cost::DECIMAL(38, 10), 4) AS unit_cost,
       round(price::DECIMAL(38, 10), 4) AS standard_price
FROM used LEFT JOIN costs USING (sku) LEFT JOIN prices USING (sku)
QUALIFY row_number() OVER (PARTITION BY sku ORDER BY ordered_at DESC, row_id DESC) = 1
