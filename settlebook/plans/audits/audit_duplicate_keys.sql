SELECT key_name, coalesce(sum(copies), 0)::BIGINT AS row_count, count(copies) AS distinct_keys,
    count(*) FILTER (copies > 1) AS repeated_keys, row_count - distinct_keys AS surplus_rows
FROM unnest([
    'entry_id', 'file_id', 'cal_date', 'store_id', 'product', 'brand', 'loaded_file_name', 'entry_business_key'
]) AS names(key_name)
LEFT JOIN (
    SELECT 'entry_id' AS key_name, count(*) AS copies FROM settlement_entries GROUP BY entry_id
    UNION ALL SELECT 'file_id', count(*) FROM file_log GROUP BY file_id
    UNION ALL SELECT 'cal_date', count(*) FROM dim_date GROUP BY cal_date
    UNION ALL SELECT 'store_id', count(*) FROM dim_store GROUP BY store_id
    UNION ALL SELECT 'product', count(*) FROM dim_product GROUP BY product
    UNION ALL SELECT 'brand', count(*) FROM dim_payment GROUP BY brand
    UNION ALL SELECT 'loaded_file_name', count(*) FROM file_log WHERE status = 'SUCESSO' GROUP BY file_name
    UNION ALL SELECT 'entry_business_key', count(*) FROM settlement_entries
        GROUP BY store_id, txn_nsu, txn_date, installment_no, entry_type
) USING (key_name)
GROUP BY key_name
