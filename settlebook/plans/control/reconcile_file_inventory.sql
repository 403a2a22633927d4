SELECT *,
    CASE WHEN NOT in_landing AND NOT in_archive THEN if(status = 'SUCESSO', 'lost', 'none')
        WHEN status IS NULL OR status = 'ERRO' THEN 'process'
        WHEN status = 'SUCESSO' AND NOT in_archive THEN 'out_of_sync'
        WHEN in_landing AND status <> 'SUCESSO' THEN 'process'
        ELSE 'none' END AS decision
FROM inventory
