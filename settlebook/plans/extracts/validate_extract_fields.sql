SELECT file_name, field_name, count(*) AS bad_details, min(line_no) AS first_line_no,
    arg_min(value, line_no) AS first_value
FROM field_values
WHERE NOT is_valid
GROUP BY file_name, field_name
