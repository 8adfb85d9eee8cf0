SELECT segment, customer_value_tier, count(*) AS customers
FROM (
    -- include plans/customers/sql/customer_value_segmentation.sql
)
GROUP BY ALL
