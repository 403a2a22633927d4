SELECT store_id, date_trunc('month', due_date)::DATE AS due_month, letter AS recv_op_type,
    count(*) AS receivables, count(DISTINCT nullif(recv_op_no, '')) AS operations,
    sum(pledged) AS op_amt, sum(if(is_open, pledged, 0)) AS open_op_amt,
    sum(if(installment_total > 1, inst_net_amt, net_amt)) AS due_amt, due_amt - op_amt AS free_amt
FROM (
    SELECT *, coalesce(recv_op_type, '') AS letter, coalesce(recv_op_amt, 0) AS pledged,
        bool_and(entry_type = 'Previsão') OVER receivable AS is_open
    FROM settlement_entries
    WINDOW receivable AS (PARTITION BY store_id, txn_nsu, txn_date, installment_no)
    QUALIFY row_number() OVER (receivable ORDER BY loaded_at DESC, entry_id DESC) = 1
)
WHERE letter <> '' OR pledged <> 0
GROUP BY store_id, due_month, letter
