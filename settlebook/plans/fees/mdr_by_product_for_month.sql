SELECT product, description, count(*) AS transactions, sum(gross_amt) AS gross_total,
    sum(net_amt) AS net_total, gross_total - net_total AS fee_total,
    100 * fee_total / nullif(gross_total, 0) AS mdr_percent
FROM (
    SELECT DISTINCT txn_nsu, gross_amt, net_amt, product
    FROM settlement_entries WHERE date_trunc('month', txn_date) = DATE '2024-12-01'
) JOIN dim_product USING (product)
GROUP BY product, description
ORDER BY fee_total DESC, product
