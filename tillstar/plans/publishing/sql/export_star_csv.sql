WITH cells AS (
    -- include plans/quality/sql/star_cells.sql
),
star_columns AS (
    SELECT table_name, column_name, data_type = 'STRING' AS is_text
    FROM (
        -- include plans/loading/sql/create_warehouse.sql
    )
)
SELECT table_name, column_name, count(cells.table_name) AS row_count,
       count(cells.table_name) - count(nullif(cell, '')) AS null_count,
       count(DISTINCT nullif(cell, '')) AS distinct_count,
       if(is_text, coalesce(sum(length(cell)), 0), NULL)::BIGINT AS text_length
FROM star_columns LEFT JOIN cells USING (table_name, column_name)
GROUP BY table_name, column_name, is_text
