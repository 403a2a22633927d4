SELECT entry_id, txn_date, weekday, entry_type, store_id, pay_tax_id, product, description, brand,
    payment_kind, file_name, status AS file_status, gross_amt, net_amt
FROM settlement_entries
LEFT JOIN dim_date ON cal_date = txn_date
LEFT JOIN dim_store USING (store_id)
LEFT JOIN dim_product USING (product)
LEFT JOIN dim_payment USING (brand)
LEFT JOIN file_log USING (file_id)
