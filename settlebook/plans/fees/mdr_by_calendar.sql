SELECT cal_year, cal_month, weekday, count(DISTINCT txn_date) AS trading_days, count(*) AS sales,
    sum(gross_amt) AS gross_total, sum(fee) AS fee_total,
    100 * fee_total / nullif(gross_total, 0) AS mdr_percent, gross_total / trading_days AS gross_per_day
FROM sales JOIN dim_date ON cal_date = txn_date
GROUP BY cal_year, cal_month, weekday
