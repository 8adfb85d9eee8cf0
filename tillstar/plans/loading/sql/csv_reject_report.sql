SELECT * EXCLUDE (fields)
FROM (
    -- include plans/loading/sql/judged_csv_records.sql
)
WHERE reason IS NOT NULL
