SELECT product, installment_kind, sum(gross_amt) AS volume, rate AS proposed_rate,
    100 * sum(fee) / nullif(volume, 0) AS break_even_percent, sum(proposed - fee) AS difference,
    sum(gross_amt * 0.0001) AS fee_per_basis_point
FROM repriced_transactions
GROUP BY product, installment_kind, rate
