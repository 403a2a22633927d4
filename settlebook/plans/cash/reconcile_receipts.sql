SELECT store_id, txn_nsu, coalesce(till_rows, 0) AS receipts, coalesce(acquirer_rows, 0) AS charges,
    till_amt, acquirer_amt,
    CASE WHEN charges = 0 THEN 'till_only' WHEN receipts = 0 THEN 'acquirer_only'
        WHEN till_amt = acquirer_amt THEN 'matched' ELSE 'amount_differs' END AS match_state
FROM (
    SELECT store_id, txn_nsu, count(*) AS till_rows, sum(amount) AS till_amt
    FROM (SELECT DISTINCT * FROM till_receipts) WHERE txn_nsu IS NOT NULL GROUP BY store_id, txn_nsu
) FULL JOIN (
    SELECT store_id, txn_nsu, count(*) AS acquirer_rows, sum(gross_amt) AS acquirer_amt
    FROM (SELECT DISTINCT store_id, txn_nsu, txn_date, gross_amt FROM settlement_entries)
    GROUP BY store_id, txn_nsu
) USING (store_id, txn_nsu)
