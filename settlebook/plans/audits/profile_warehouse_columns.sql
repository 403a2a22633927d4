WITH cells AS (
    SELECT 'settlement_entries' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM settlement_entries)
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'file_log' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM file_log)
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'dim_date' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM dim_date)
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'dim_store' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM dim_store)
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'dim_product' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM dim_product)
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'dim_payment' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM dim_payment)
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
), warehouse_columns AS (
    SELECT 'settlement_entries' AS table_name, column_name, column_type FROM (DESCRIBE settlement_entries)
    UNION ALL
    SELECT 'file_log' AS table_name, column_name, column_type FROM (DESCRIBE file_log)
    UNION ALL
    SELECT 'dim_date' AS table_name, column_name, column_type FROM (DESCRIBE dim_date)
    UNION ALL
    SELECT 'dim_store' AS table_name, column_name, column_type FROM (DESCRIBE dim_store)
    UNION ALL
    SELECT 'dim_product' AS table_name, column_name, column_type FROM (DESCRIBE dim_product)
    UNION ALL
    SELECT 'dim_payment' AS table_name, column_name, column_type FROM (DESCRIBE dim_payment)
)
SELECT table_name, column_name, count(cells.table_name) AS row_count,
    row_count - count(value) AS null_count, count(DISTINCT value) AS distinct_count,
    (max(length(value)) FILTER (column_type = 'VARCHAR'))::INT AS max_length
FROM warehouse_columns LEFT JOIN cells USING (table_name, column_name)
GROUP BY table_name, column_name
