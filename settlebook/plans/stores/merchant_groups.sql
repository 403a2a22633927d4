WITH RECURSIVE ties AS (
    SELECT store_id, 'tax id ' || pay_tax_id AS tie FROM dim_store WHERE regexp_full_match(pay_tax_id, '[0-9]{14}')
    UNION SELECT store_id, 'code ' || sale_merchant FROM dim_store WHERE sale_merchant <> ''
    UNION SELECT store_id, 'code ' || pay_merchant FROM dim_store WHERE pay_merchant <> ''
), reach AS (
    SELECT store_id, store_id AS other FROM dim_store
    UNION
    SELECT reach.store_id, far.store_id
    FROM reach JOIN ties near ON near.store_id = reach.other JOIN ties far ON far.tie = near.tie
)
SELECT reach.store_id, min(other) AS group_id, count(*) AS group_stores,
    coalesce(sum(gross), 0) AS group_gross, coalesce(sum(fee), 0) AS group_fee
FROM reach
LEFT JOIN (SELECT store_id AS other, sum(gross_amt) AS gross, sum(fee) AS fee FROM sales GROUP BY store_id)
    USING (other)
GROUP BY reach.store_id
