SELECT date_trunc('month', txn_date)::DATE AS txn_month, product, count(*) AS sales,
    sum(gross_amt) AS gross_total, sum(gross_amt - net_amt) AS fee_total,
    sum(gross_amt - net_amt) FILTER (was_known) AS previous_fee,
    CASE WHEN previous_fee IS NULL THEN 'new' WHEN bool_and(was_known) THEN 'unchanged'
        ELSE 'restated' END AS refresh_state
FROM (
    SELECT store_id, txn_nsu, txn_date, brand, product, installment_total, gross_amt, net_amt,
        min(loaded_at) < TIMESTAMP '2024-12-01' AS was_known
    FROM settlement_entries GROUP BY ALL
)
GROUP BY txn_month, product
