SELECT file_name, line_no, string_agg(field_name, ',' ORDER BY field_name) AS bad_fields,
    count(*)::INT AS bad_field_count, line
FROM field_values JOIN extract_lines USING (file_name, line_no)
WHERE NOT is_valid
GROUP BY file_name, line_no, line
