SELECT store_id,
    CASE WHEN due_date >= DATE '2024-12-31' THEN 'not_due'
        WHEN due_date >= DATE '2024-12-31' - 30 THEN '1_30'
        WHEN due_date >= DATE '2024-12-31' - 60 THEN '31_60'
        WHEN due_date >= DATE '2024-12-31' - 90 THEN '61_90'
        ELSE 'over_90' END AS age_bucket,
    count(*) AS receivables, sum(due_amt) AS open_amt, min(due_date) AS oldest_due_date
FROM latest_sides
ANTI JOIN (SELECT * FROM settlement_entries WHERE entry_type <> 'Previsão' AND entry_date <= '2024-12-31')
    USING (store_id, txn_nsu, txn_date, installment_no)
WHERE is_forecast
GROUP BY store_id, age_bucket
