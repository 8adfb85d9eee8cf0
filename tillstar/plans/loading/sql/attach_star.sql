-- include plans/quality/sql/check_row_counts.sql
