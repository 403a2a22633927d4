SELECT key_column, missing_value, count(*) AS entries, sum(gross_amt) AS gross_total
FROM (
    SELECT 'store_id' AS key_column, store_id AS missing_value, gross_amt
    FROM settlement_entries ANTI JOIN dim_store USING (store_id)
    UNION ALL
    SELECT 'product', product, gross_amt FROM settlement_entries ANTI JOIN dim_product USING (product)
    UNION ALL
    SELECT 'brand', brand, gross_amt FROM settlement_entries ANTI JOIN dim_payment USING (brand)
    UNION ALL
    SELECT 'file_id', file_id::VARCHAR, gross_amt FROM settlement_entries ANTI JOIN file_log USING (file_id)
)
GROUP BY key_column, missing_value
