SELECT file_name, lot_no::INT AS lot_no, max(line_no) AS last_line_no,
    count(*) FILTER (is_detail) AS details,
    sum(try_cast(line[3:8] AS BIGINT))
        FILTER (ends_lot AND regexp_full_match(line[3:8], '[0-9]{6}'))::BIGINT AS stated_details,
    coalesce(sum(money['gross_amt']), 0) AS gross_total,
    sum(try_cast(line[9:22] AS DECIMAL(16,0)) * 0.01)
        FILTER (ends_lot AND regexp_full_match(line[9:22], '[0-9]{14}')) AS stated_gross,
    coalesce(details = stated_details AND gross_total = stated_gross, false) AS is_balanced
FROM (
    SELECT *, count(*) FILTER (opens_lot) OVER (PARTITION BY file_name ORDER BY line_no) AS lot_no
    FROM (
        SELECT *, starts_with(line, 'L9') AS ends_lot,
            starts_with(line, 'L0') OR lag(starts_with(line, 'L9'), 1, true)
                OVER (PARTITION BY file_name ORDER BY line_no) AS opens_lot
        FROM placed_lines
        WHERE is_detail OR starts_with(line, 'L0') OR starts_with(line, 'L9')
    )
) LEFT JOIN parsed_details USING (file_name, line_no)
GROUP BY file_name, lot_no
