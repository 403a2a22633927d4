SELECT (3 - grouping(txn_month) - grouping(product) - grouping(installment_kind))::INT AS depth,
    txn_month, product, installment_kind, count(*) AS transactions, sum(gross_amt) AS gross_total,
    sum(fee) AS fee_total, 100 * fee_total / nullif(gross_total, 0) AS mdr_percent
FROM dated_transactions
GROUP BY ROLLUP (txn_month, product, installment_kind)
HAVING count(*) > 0
