WITH used AS (
    -- include plans/modeling/sql/placeable_export_rows.sql
),
days AS (
    SELECT unnest(generate_series(make_date(min(year(order_date)), 1, 1),
                                  make_date(max(year(order_date)), 12, 31), INTERVAL 1 DAY))::DATE
                                      AS d
    FROM used
)
SELECT d AS date_key, strftime(d, '%a') AS day_of_week, dayname(d) AS day_name,
       day(d) AS day_of_month, month(d) AS month_number, monthname(d) AS month_name,
       quarter(d) AS quarter_number, year(d) AS year_number, isodow(d) > 5 AS is_weekend,
       year(d) + if(month(d) >= 4, 1, 0) AS fiscal_year
FROM days
