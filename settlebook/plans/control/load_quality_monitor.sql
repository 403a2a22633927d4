WITH days AS (
    SELECT processed_at::DATE AS load_date, count(*) AS attempts, count(DISTINCT file_name) AS files,
        count(*) FILTER (status = 'SUCESSO') AS loaded, count(*) FILTER (status = 'ERRO') AS failed
    FROM file_log GROUP BY load_date
), messages AS (
    SELECT processed_at::DATE AS day, unnest(string_split(error_text, chr(10))) AS message FROM file_log
)
SELECT *,
    (SELECT sum(failed) / sum(attempts) FROM days WHERE load_date BETWEEN d.load_date - 6 AND d.load_date)
        AS failure_rate_7d,
    (SELECT message FROM messages WHERE day = d.load_date AND message <> ''
        GROUP BY message ORDER BY count(*) DESC, message LIMIT 1) AS top_error
FROM days d
