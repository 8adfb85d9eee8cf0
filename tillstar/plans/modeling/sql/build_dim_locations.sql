WITH used AS (
    -- include plans/modeling/sql/placeable_export_rows.sql
)
SELECT DISTINCT
       left(sha256(array_to_string(list_transform([country, region, state, city, postal_code,
           market],
           lambda part: coalesce(length(part) || ':' || part, '-')), '')), 32) AS location_key,
       country, region, state, city, postal_code, market
FROM used
