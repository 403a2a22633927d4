SELECT *, false AS is_new FROM dim_date
UNION ALL
SELECT DISTINCT txn_date, dayname(txn_date), month(txn_date)::INT, year(txn_date)::INT, true
FROM loadable_details
WHERE txn_date NOT IN (SELECT cal_date FROM dim_date)
