SELECT 'log_status' AS check_name, count(*) AS rows_checked,
    count(*) FILTER (status NOT IN ('SUCESSO', 'ERRO', 'PROCESSANDO')) AS violations
FROM file_log
UNION ALL SELECT 'log_path_length', count(*), count(*) FILTER (length(archive_path) > 255) FROM file_log
UNION ALL SELECT 'date_month', count(*), count(*) FILTER (cal_month < 1 OR cal_month > 12) FROM dim_date
UNION ALL SELECT 'date_year', count(*), count(*) FILTER (cal_year < 2000) FROM dim_date
UNION ALL SELECT 'tax_id_length', count(*), count(*) FILTER (length(pay_tax_id) <> 14) FROM dim_store
UNION ALL SELECT 'tax_id_digits', count(*), count(*) FILTER (NOT regexp_full_match(pay_tax_id, '[0-9]{14}')) FROM dim_store
UNION ALL SELECT 'entry_gross', count(*), count(*) FILTER (gross_amt < 0) FROM settlement_entries
UNION ALL SELECT 'entry_net', count(*), count(*) FILTER (net_amt < 0) FROM settlement_entries
UNION ALL SELECT 'entry_text_length', count(*), count(*) FILTER (
    length(store_id) > 15 OR length(txn_time) > 6 OR length(card_no) > 19 OR length(bank) > 3
    OR length(branch) > 6 OR length(account) > 11 OR length(auth_code) > 12 OR length(order_code) > 30
    OR length(country) > 3 OR length(origin_nsu) > 6 OR length(recv_op_no) > 20)
FROM settlement_entries
