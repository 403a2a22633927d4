SELECT *, rank() OVER (ORDER BY total_impact)::INT AS cost_rank
FROM (
    SELECT scenario, sum(impact) AS total_impact, total_impact / count(*) AS monthly_average,
        first(txn_month ORDER BY impact DESC, txn_month) AS peak_month
    FROM (SELECT scenario, txn_month, sum(proposed - fee) AS impact FROM scenario_transactions GROUP BY ALL)
    GROUP BY scenario
) JOIN (
    SELECT scenario, first(product ORDER BY abs(impact) DESC, product) AS top_product
    FROM (SELECT scenario, product, sum(proposed - fee) AS impact FROM scenario_transactions GROUP BY ALL)
    GROUP BY scenario
) USING (scenario)
