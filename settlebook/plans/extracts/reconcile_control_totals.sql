SELECT file_name, line_count,
    if(regexp_full_match(trailer[3:8], '[0-9]{6}'), try_cast(trailer[3:8] AS BIGINT), NULL) AS stated_lines,
    details, stated_details, coalesce(gross, 0) AS gross_total, stated_gross,
    coalesce(line_count = stated_lines AND details = stated_details AND gross_total = stated_gross, false)
        AS is_balanced
FROM file_outlines
LEFT JOIN (
    SELECT file_name, sum(amount) AS gross FROM field_values WHERE field_name = 'gross_amt' GROUP BY file_name
) USING (file_name)
LEFT JOIN (
    SELECT file_name,
        (sum(try_cast(line[3:8] AS BIGINT)) FILTER (regexp_full_match(line[3:8], '[0-9]{6}')))::BIGINT
            AS stated_details,
        sum(try_cast(line[9:22] AS DECIMAL(14,0)) * 0.01) FILTER (regexp_full_match(line[9:22], '[0-9]{14}'))
            AS stated_gross
    FROM extract_lines WHERE starts_with(line, 'L9') GROUP BY file_name
) USING (file_name)
