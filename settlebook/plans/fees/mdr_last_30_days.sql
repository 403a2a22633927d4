SELECT product, installment_kind, count(*) AS transactions, sum(gross_amt) AS gross_total,
    sum(fee) AS fee_total, 100 * fee_total / nullif(gross_total, 0) AS mdr_percent
FROM dated_transactions
WHERE txn_date BETWEEN '2024-12-01' AND '2024-12-31'
GROUP BY product, installment_kind
