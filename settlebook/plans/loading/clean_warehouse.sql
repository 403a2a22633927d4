WITH attempts AS (
    SELECT file_id, status, row_number() OVER (
        PARTITION BY file_name, status ORDER BY processed_at DESC, file_id DESC) > 1 AS has_later
    FROM file_log
), judged AS (
    SELECT *,
        CASE WHEN status IS NULL THEN 'unlogged' WHEN status <> 'SUCESSO' THEN 'unfinished'
            WHEN has_later THEN 'superseded' WHEN gross_amt < 0 OR net_amt < 0 THEN 'negative'
        END AS fault
    FROM settlement_entries LEFT JOIN attempts USING (file_id)
), compared AS (
    SELECT *, first(entry_id) OVER (
        PARTITION BY fault,
            store_id, txn_nsu, txn_date, txn_time, entry_type, entry_date, product_kind,
            capture_mode, gross_amt, discount_amt, net_amt, card_no, installment_no,
            installment_total, installment_nsu, inst_gross_amt, inst_discount_amt, inst_net_amt,
            coalesce(bank, ''), coalesce(branch, ''), coalesce(account, ''), auth_code, brand, product,
            interchange_fee_amt, admin_fee_amt, inst_interchange_amt, inst_admin_amt,
            cross_border_reducer_amt, prepay_fee_amt, prepay_net_amt, txn_type,
            coalesce(order_code, ''), country, due_date, coalesce(debit_balance_flag, ''),
            coalesce(resend_flag, ''), coalesce(origin_nsu, ''), coalesce(recv_op_no, ''),
            coalesce(recv_op_seq, ''), coalesce(recv_op_type, ''), recv_op_amt
        ORDER BY loaded_at DESC, entry_id DESC) AS latest_twin
    FROM judged
)
SELECT entry_id, file_id, gross_amt, net_amt,
    coalesce(fault, if(latest_twin = entry_id, 'kept', 'repeat')) AS outcome,
    if(outcome = 'repeat', latest_twin, NULL) AS kept_entry_id
FROM compared
