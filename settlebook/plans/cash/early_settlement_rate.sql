-- The rate is found by bisection on x = ln(1 + r).
WITH RECURSIVE advances AS (
    SELECT store_id, date_trunc('month', entry_date)::DATE AS pay_month, count(*) AS receivables,
        sum(prepay_net_amt) AS received_amt, sum(prepay_fee_amt) AS early_fee,
        list({'due': (prepay_net_amt + prepay_fee_amt)::DOUBLE, 'days': due_date - entry_date}) AS flows
    FROM (
        SELECT DISTINCT ON (store_id, txn_nsu, txn_date, installment_no) * FROM settlement_entries
        WHERE entry_type = 'Liquidação Antecipada' ORDER BY loaded_at DESC, entry_id DESC
    )
    WHERE prepay_net_amt > 0 AND prepay_fee_amt >= 0 AND due_date > entry_date
    GROUP BY store_id, pay_month
), search AS (
    SELECT *, 0::DOUBLE AS x, 256::DOUBLE AS step FROM advances
    UNION ALL
    SELECT * REPLACE (
        if(list_sum([f.due * exp(-(x + step) * f.days / 30) FOR f IN flows]) >= received_amt, x + step, x) AS x,
        step / 2 AS step)
    FROM search WHERE step > 1e-16
)
SELECT store_id, pay_month, receivables, received_amt, early_fee,
    if(early_fee = 0, 0, 100 * (exp(x) - 1)) AS monthly_percent
FROM search
WHERE step <= 1e-16
