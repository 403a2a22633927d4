SELECT store_id, txn_month, pay_merchant, pay_tax_id, count(*) AS sales, sum(gross_amt) AS gross_total,
    sum(fee) AS fee_total, 100 * fee_total / nullif(gross_total, 0) AS mdr_percent
FROM sales LEFT JOIN dim_store USING (store_id)
GROUP BY store_id, txn_month, pay_merchant, pay_tax_id
