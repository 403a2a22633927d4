SELECT brand, payment_kind, product_kind, capture_mode,
    if(installment_total > 1, 'parcelado', 'a_vista') AS installment_kind,
    count(*) AS transactions, sum(gross_amt) AS gross_total, sum(gross_amt - net_amt) AS fee_total,
    100 * fee_total / nullif(gross_total, 0) AS mdr_percent
FROM (
    SELECT DISTINCT store_id, txn_nsu, txn_date, brand, product_kind, capture_mode, installment_total,
        gross_amt, net_amt
    FROM settlement_entries
) JOIN dim_payment USING (brand)
GROUP BY brand, payment_kind, product_kind, capture_mode, installment_kind
