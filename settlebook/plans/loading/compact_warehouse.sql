SELECT 'settlement_entries' AS table_name, count(*) AS row_count FROM settlement_entries
UNION ALL SELECT 'file_log', count(*) FROM file_log
UNION ALL SELECT 'dim_date', count(*) FROM dim_date
UNION ALL SELECT 'dim_store', count(*) FROM dim_store
UNION ALL SELECT 'dim_product', count(*) FROM dim_product
UNION ALL SELECT 'dim_payment', count(*) FROM dim_payment
