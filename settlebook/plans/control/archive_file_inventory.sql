SELECT file_name,
    CASE WHEN feed IS NOT NULL THEN 'regular' WHEN contains(file_name, 'EXTRATO') THEN 'irregular'
        ELSE 'other' END AS name_class,
    feed, name_date, sequence_no, size_bytes, size_bytes = 0 AS is_empty
FROM file_listing LEFT JOIN regular_names USING (file_name)
WHERE place = 'archive' AND NOT is_folder
