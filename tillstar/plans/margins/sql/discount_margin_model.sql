WITH categories AS (
    SELECT product_key, min(category) AS category, min(sub_category) AS sub_category
    FROM dim_products GROUP BY ALL
),
lines AS (
    SELECT category, sub_category, discount_pct::DOUBLE AS x, profit_amount / sales_amount AS y
    FROM fact_sales LEFT JOIN categories USING (product_key)
    WHERE sales_amount > 0 AND profit_amount IS NOT NULL AND discount_pct BETWEEN 0 AND 1
),
fits AS (
    SELECT category, sub_category, count(*) AS line_count,
           if(count(DISTINCT x) > 1, regr_intercept(y, x), NULL) AS intercept,
           if(count(DISTINCT x) > 1, regr_slope(y, x), NULL) AS slope
    FROM lines GROUP BY ALL
)
SELECT *, if(slope < -0.000001, -intercept / slope, NULL) AS break_even_discount FROM fits
