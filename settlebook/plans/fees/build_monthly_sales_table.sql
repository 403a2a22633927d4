SELECT store_id, txn_nsu, txn_date, brand, product, installment_total, gross_amt, net_amt,
    gross_amt - net_amt AS fee, date_trunc('month', txn_date)::DATE AS txn_month,
    if(installment_total > 1, 'parcelado', 'a_vista') AS installment_kind,
    count(*) AS entries, min(loaded_at) AS first_loaded_at
FROM settlement_entries
GROUP BY ALL
