SELECT store_id, scenario AS best_scenario, sum(fee) AS current_fee,
    sum(coalesce(gross_amt::DECIMAL(25,2) * rate * 0.01, fee)) AS proposed_fee,
    current_fee - proposed_fee AS saving
FROM (SELECT * FROM sales JOIN valid_scenarios ON true)
LEFT JOIN rate_scenarios USING (scenario, product, installment_kind)
GROUP BY store_id, scenario
QUALIFY row_number() OVER (PARTITION BY store_id ORDER BY proposed_fee, scenario) = 1
