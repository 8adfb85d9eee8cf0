WITH costs AS (SELECT product_key, min(unit_cost) AS unit_cost FROM dim_products GROUP BY ALL),
lines AS (
    SELECT product_key, unit_cost, profit_amount AS booked,
           sales_amount - quantity * unit_cost AS expected,
           booked IS NOT NULL AND expected IS NOT NULL AS comparable
    FROM fact_sales LEFT JOIN costs USING (product_key)
)
SELECT product_key, unit_cost, count(*) AS line_count,
       count(*) FILTER (comparable) AS compared_lines,
       count(*) FILTER (booked NOT BETWEEN expected - 0.01 AND expected + 0.01) AS mismatched_lines,
       sum(booked) FILTER (comparable) AS booked_profit,
       sum(expected) FILTER (comparable) AS expected_profit,
       booked_profit - expected_profit AS difference
FROM lines
GROUP BY product_key, unit_cost
