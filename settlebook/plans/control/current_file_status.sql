SELECT file_name, file_id, status, error_text, processed_at, attempts, status = 'SUCESSO' AS is_loaded
FROM latest_attempts
