WITH months AS (
    SELECT product, txn_month, count(*) AS transactions, sum(gross_amt) AS gross_total,
        sum(fee) AS fee_total, 100 * fee_total / nullif(gross_total, 0) AS mdr_percent
    FROM dated_transactions GROUP BY product, txn_month
)
SELECT m.*, last_month.mdr_percent AS previous_month_percent, last_year.mdr_percent AS previous_year_percent,
    m.fee_total - last_month.fee_total AS fee_change,
    (SELECT sum(fee_total) FROM months
        WHERE product = m.product AND txn_month BETWEEN date_trunc('year', m.txn_month) AND m.txn_month)
        AS fee_year_to_date
FROM months m
LEFT JOIN months last_month
    ON last_month.product = m.product AND last_month.txn_month = m.txn_month - INTERVAL 1 MONTH
LEFT JOIN months last_year
    ON last_year.product = m.product AND last_year.txn_month = m.txn_month - INTERVAL 12 MONTH
