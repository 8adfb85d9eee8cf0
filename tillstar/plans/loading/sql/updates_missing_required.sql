UNPIVOT (
    SELECT count(*) - count(COLUMNS('_key$|^order_date$')) FROM line_updates WHERE NOT is_deleted
) ON COLUMNS(*) INTO NAME column_name VALUE missing_rows
