SELECT file_name, count(*) AS misnumbered_lines, count(*) - count(record_no) AS unreadable_lines,
    min(line_no) AS first_line_no, first(record_no ORDER BY line_no) AS first_record_no
FROM (
    SELECT file_name, line_no,
        CASE line[:2] WHEN 'CV' THEN line[391:396] WHEN 'A0' THEN line[73:78]
            WHEN 'L0' THEN line[13:18] WHEN 'L9' THEN line[23:28] WHEN 'A9' THEN line[9:14]
        END AS digits,
        if(regexp_full_match(digits, '[0-9]{6}'), try_cast(digits AS BIGINT), NULL) AS record_no
    FROM extract_lines
)
WHERE record_no IS DISTINCT FROM line_no
GROUP BY file_name
