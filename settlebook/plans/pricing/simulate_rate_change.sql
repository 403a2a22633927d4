SELECT txn_month, product, installment_kind, count(*) AS transactions, sum(gross_amt) AS volume,
    sum(fee) AS current_fee, sum(proposed) AS proposed_fee, sum(proposed - fee) AS difference
FROM repriced_transactions
GROUP BY txn_month, product, installment_kind
