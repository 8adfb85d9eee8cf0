WITH cells AS (
    -- include plans/quality/sql/star_cells.sql
),
star_columns AS (
    SELECT table_name, column_name, data_type = 'STRING' AS is_text
    FROM (
        -- include plans/loading/sql/create_warehouse.sql
    )
),
counted AS (SELECT *, count(*) AS n FROM cells GROUP BY ALL)
SELECT table_name, column_name, coalesce(sum(n), 0)::BIGINT AS row_count,
       coalesce(sum(n) FILTER (cell IS NULL), 0)::BIGINT AS null_count,
       if(is_text, coalesce(sum(n) FILTER (cell SIMILAR TO ' *'), 0), NULL)::BIGINT AS blank_count,
       if(is_text, coalesce(sum(n) FILTER (
           cell NOT SIMILAR TO ' *' AND (cell LIKE ' %' OR cell LIKE '% ')), 0), NULL)::BIGINT
           AS padded_count,
       count(cell) AS distinct_count,
       coalesce(max(n) FILTER (cell IS NOT NULL), 0) AS top_value_rows
FROM star_columns LEFT JOIN counted USING (table_name, column_name)
GROUP BY table_name, column_name, is_text
