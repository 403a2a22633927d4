SELECT file_id, file_name,
    CASE WHEN status IS NULL THEN 'unlogged' WHEN status = 'SUCESSO' THEN 'superseded'
        ELSE 'unfinished' END AS problem,
    count(*) AS entries, sum(gross_amt) AS gross_total
FROM settlement_entries LEFT JOIN file_log USING (file_id)
WHERE file_id NOT IN (
    SELECT file_id FROM file_log WHERE status = 'SUCESSO'
    QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY processed_at DESC, file_id DESC) = 1)
GROUP BY ALL
