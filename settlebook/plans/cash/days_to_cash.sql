SELECT product, if(installment_total > 1, 'parcelado', 'a_vista') AS installment_kind,
    count(*) AS receivables, sum(paid) AS paid_amt,
    sum(paid * (due_date - txn_date)) / sum(paid) AS agreed_days,
    sum(paid * (entry_date - txn_date)) / sum(paid) AS actual_days
FROM (
    SELECT *, if(entry_type = 'Liquidação Antecipada', prepay_net_amt, due_amt) AS paid
    FROM latest_sides WHERE NOT is_forecast
)
WHERE paid > 0
GROUP BY ALL
