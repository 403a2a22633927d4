SELECT file_name, status, count(entry_id) AS entries,
    coalesce(sum(gross_amt), 0) AS gross_total, coalesce(sum(net_amt), 0) AS net_total,
    min(txn_date) AS first_txn_date, max(txn_date) AS last_txn_date
FROM latest_attempts LEFT JOIN settlement_entries USING (file_id)
GROUP BY file_name, status
