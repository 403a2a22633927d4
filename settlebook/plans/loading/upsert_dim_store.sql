SELECT *, false AS is_new FROM dim_store
UNION ALL
SELECT text['store_id'], text['sale_merchant'], text['pay_merchant'], text['pay_tax_id'], true
FROM loadable_details
WHERE text['store_id'] NOT IN (SELECT store_id FROM dim_store)
QUALIFY row_number() OVER (PARTITION BY text['store_id'] ORDER BY generated_on, file_name, line_no) = 1
