SELECT file_name, min(file_name) OVER (PARTITION BY content) AS original_name,
    count(*) OVER (PARTITION BY content) AS copies, details
FROM (
    SELECT file_name, count(*) AS details, list_sort(list(line[:390])) AS content
    FROM placed_lines WHERE is_detail GROUP BY file_name
)
QUALIFY copies > 1
