SELECT scenario, txn_month, sum(gross_amt) AS volume,
    coalesce(sum(gross_amt) FILTER (rate IS NOT NULL), 0) AS repriced_volume,
    sum(fee) AS current_fee, sum(proposed) AS proposed_fee, sum(proposed - fee) AS difference
FROM scenario_transactions
GROUP BY scenario, txn_month
