SELECT file_name, field_name, value AS bad_value,
    if(field_name = 'txn_type' AND value IN ('01', '02', '03', '04'), 'unused', 'unknown') AS problem,
    count(*) AS occurrences, list(line_no ORDER BY line_no) AS line_nos
FROM field_values
WHERE NOT is_valid
    AND field_name IN ('entry_type', 'product_kind', 'capture_mode', 'brand', 'product', 'txn_type')
GROUP BY file_name, field_name, value
