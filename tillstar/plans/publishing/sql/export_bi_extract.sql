SELECT order_line_key, order_id, order_date, fiscal_year, is_weekend,
       customer_key, customer_name, segment, product_key, category, sub_category,
       location_key, region, postal_code, quantity, sales_amount, profit_amount
FROM (
    -- include plans/publishing/sql/star_join.sql
)
