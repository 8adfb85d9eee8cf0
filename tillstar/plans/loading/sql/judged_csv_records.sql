-- Every CSV record with its unquoted fields, and its first fault if it has one.
WITH declared AS (
    -- include plans/loading/sql/create_warehouse.sql
),
split AS (
    SELECT *, regexp_extract_all(',' || line_text, ',("(?:[^"]|"")*"|[^",]*)', 1) AS raw
    FROM csv_lines JOIN (SELECT table_name, count(*) AS width FROM declared GROUP BY ALL)
        USING (table_name)
    WHERE line_no > 1
),
records AS (
    SELECT *, list_transform(raw, lambda f:
                  nullif(if(f LIKE '"%', replace(f[2:-2], '""', '"'), f), '')) AS fields
    FROM split
),
cells AS (
    SELECT line_id, column_name, position, required, fields[position] AS cell,
           CASE data_type
               WHEN 'STRING' THEN true
               WHEN 'INTEGER' THEN cell SIMILAR TO '-?[0-9]+'
                   AND TRY_CAST(cell AS BIGINT) IS NOT NULL
               WHEN 'NUMERIC' THEN cell SIMILAR TO '-?[0-9]{1,14}([.][0-9]{1,4})?'
               WHEN 'BOOLEAN' THEN lower(cell) IN ('true', 'false')
               ELSE regexp_full_match(cell, '[0-9]{4}-[0-9]{2}-[0-9]{2}'
                        || if(data_type = 'DATE', '', ' ([01][0-9]|2[0-3])(:[0-5][0-9]){2}'))
                    AND cell >= '0001' AND TRY_CAST(cell[:10] AS DATE) IS NOT NULL
           END AS readable
    FROM records JOIN declared USING (table_name)
),
faults AS (
    SELECT line_id,
           arg_min(column_name, position) FILTER (cell IS NOT NULL AND NOT readable) AS unreadable,
           arg_min(column_name, position) FILTER (cell IS NULL AND required) AS missing
    FROM cells GROUP BY line_id
)
SELECT line_id, table_name, file_name, line_no,
       CASE WHEN array_to_string(raw, ',') <> line_text THEN 'quoting'
            WHEN len(raw) <> width THEN 'field_count'
            WHEN unreadable IS NOT NULL THEN 'bad_value'
            WHEN missing IS NOT NULL THEN 'missing_required' END AS reason,
       CASE reason WHEN 'bad_value' THEN unreadable WHEN 'missing_required' THEN missing END
           AS column_name,
       fields
FROM records JOIN faults USING (line_id)
