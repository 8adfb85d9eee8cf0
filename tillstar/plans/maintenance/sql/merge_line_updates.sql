WITH winners AS (
    -- include plans/maintenance/sql/winning_line_updates.sql
)
SELECT * FROM fact_sales WHERE order_line_key NOT IN (SELECT order_line_key FROM winners)
UNION ALL
SELECT * EXCLUDE (update_id, sent_at, is_deleted, versions) FROM winners WHERE NOT is_deleted
