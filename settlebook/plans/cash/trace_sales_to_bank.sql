WITH states AS (
    SELECT store_id, txn_nsu AS linked_nsu,
        CASE WHEN is_forecast THEN 'open' WHEN difference >= 0 THEN 'banked' ELSE 'unconfirmed' END AS state,
        if(entry_type = 'Liquidação Antecipada', prepay_net_amt, due_amt) AS money
    FROM (SELECT *, entry_date AS pay_date FROM latest_sides)
    LEFT JOIN bank_days USING (bank, branch, account, pay_date)
    QUALIFY row_number() OVER (
        PARTITION BY store_id, txn_nsu, txn_date, installment_no ORDER BY is_forecast) = 1
)
SELECT receipt_id, store_id, amount, linked_nsu, count(state) AS receivables,
    sum(if(state = 'open', money, 0)) AS open_amt, sum(if(state = 'banked', money, 0)) AS banked_amt,
    sum(if(state = 'unconfirmed', money, 0)) AS unconfirmed_amt,
    amount - coalesce(sum(money), 0) AS gap_amt,
    CASE WHEN count(state) = 0 THEN 'not_reported' WHEN bool_or(state = 'unconfirmed') THEN 'unconfirmed'
        WHEN bool_or(state = 'open') THEN 'open' ELSE 'banked' END AS cash_state
FROM (
    SELECT DISTINCT receipt_id, store_id, amount, coalesce(txn_nsu, matched_nsu) AS linked_nsu
    FROM till_receipts LEFT JOIN receipt_matches USING (receipt_id, store_id)
) LEFT JOIN states USING (store_id, linked_nsu)
GROUP BY receipt_id, store_id, amount, linked_nsu
