SELECT store_id, txn_nsu, txn_date, installment_no, side, len(sent) AS versions,
    sent[-1].amount - sent[1].amount AS amount_change,
    sent[-1].entry_date - sent[1].entry_date AS days_moved, revised_at
FROM (
    SELECT store_id, txn_nsu, txn_date, installment_no,
        if(entry_type = 'Previsão', 'forecast', 'settlement') AS side,
        list({'entry_date': entry_date, 'amount': if(installment_total > 1, inst_net_amt, net_amt)}
            ORDER BY loaded_at, entry_id) AS sent,
        max(loaded_at) AS revised_at
    FROM settlement_entries
    GROUP BY ALL
)
WHERE sent[-1] <> sent[1]
