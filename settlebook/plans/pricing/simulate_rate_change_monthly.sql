SELECT txn_month, sum(gross_amt) AS volume, sum(fee) AS current_fee, sum(proposed) AS proposed_fee,
    sum(proposed - fee) AS difference, sum(difference) OVER () AS total_impact
FROM repriced_transactions
GROUP BY txn_month
ORDER BY txn_month
