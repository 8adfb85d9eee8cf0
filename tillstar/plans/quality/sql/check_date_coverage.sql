SELECT min(first_day) AS earliest_order, max(last_day) AS latest_order,
       count(first_day) AS distinct_months_covered
FROM (
    SELECT min(order_date) AS first_day, max(order_date) AS last_day
    FROM fact_sales GROUP BY year(order_date), month(order_date)
)
