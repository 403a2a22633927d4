SELECT * FROM (
    SELECT entry_id, 'sale_net' AS check_name, file_id, gross_amt - discount_amt - net_amt AS difference
    FROM settlement_entries
    UNION ALL
    SELECT entry_id, 'installment_net', file_id, inst_gross_amt - inst_discount_amt - inst_net_amt
    FROM settlement_entries WHERE installment_total > 1
    UNION ALL
    SELECT entry_id, 'fee_components', file_id, discount_amt - interchange_fee_amt - admin_fee_amt
    FROM settlement_entries WHERE interchange_fee_amt <> 0 OR admin_fee_amt <> 0
    UNION ALL
    SELECT entry_id, 'early_net', file_id,
        if(installment_total > 1, inst_net_amt, net_amt) - prepay_fee_amt - prepay_net_amt
    FROM settlement_entries WHERE entry_type = 'Liquidação Antecipada'
)
WHERE difference <> 0
