SELECT store_id, sale_merchant, pay_merchant, pay_tax_id, bool_or(generated_on IS NULL) AS in_dimension,
    count(generated_on) AS details, min(generated_on) AS first_seen, max(generated_on) AS last_seen
FROM (
    SELECT *, NULL::DATE AS generated_on FROM dim_store
    UNION ALL
    SELECT text['store_id'], text['sale_merchant'], text['pay_merchant'], text['pay_tax_id'], generated_on
    FROM loadable_details
)
GROUP BY store_id, sale_merchant, pay_merchant, pay_tax_id
QUALIFY count(*) OVER (PARTITION BY store_id) > 1
