SELECT date_trunc('month', txn_date)::DATE AS txn_month, product, sum(gross_amt) AS gross_total,
    sum(gross_amt - net_amt) AS fee_total, sum(interchange_fee_amt) AS interchange_total,
    sum(admin_fee_amt) AS admin_total, fee_total - interchange_total - admin_total AS unitemised_total,
    coalesce(sum(early_fee), 0) AS early_fee_total,
    100 * (fee_total + early_fee_total) / nullif(gross_total, 0) AS all_in_percent
FROM (
    SELECT DISTINCT ON (store_id, txn_nsu, txn_date) * FROM settlement_entries
    ORDER BY loaded_at DESC, entry_id DESC
) LEFT JOIN (
    SELECT store_id, txn_nsu, txn_date, sum(prepay_fee_amt) AS early_fee
    FROM (
        SELECT DISTINCT ON (store_id, txn_nsu, txn_date, installment_no) * FROM settlement_entries
        WHERE entry_type = 'Liquidação Antecipada' ORDER BY loaded_at DESC, entry_id DESC
    )
    GROUP BY store_id, txn_nsu, txn_date
) USING (store_id, txn_nsu, txn_date)
GROUP BY txn_month, product
