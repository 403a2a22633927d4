SELECT * EXCLUDE (numbers),
    [n::INT FOR n IN range(1, installment_total + 1) IF NOT list_contains(numbers, n)] AS missing_installments
FROM (
    SELECT store_id, txn_nsu, txn_date,
        first(installment_total ORDER BY loaded_at DESC, entry_id DESC) AS installment_total,
        first(gross_amt ORDER BY loaded_at DESC, entry_id DESC) AS gross_amt,
        count(*) AS installments_seen, sum(inst_gross_amt) AS installments_gross,
        list(installment_no) AS numbers
    FROM (
        SELECT DISTINCT ON (store_id, txn_nsu, txn_date, installment_no) * FROM settlement_entries
        WHERE installment_total > 1 ORDER BY loaded_at DESC, entry_id DESC
    )
    GROUP BY store_id, txn_nsu, txn_date
)
WHERE len(missing_installments) > 0 OR installments_gross <> gross_amt
