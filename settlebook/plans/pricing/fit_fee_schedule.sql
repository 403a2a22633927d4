SELECT store_id, product, installment_kind, count(*) AS sales,
    100 * regr_slope(fee, gross_amt) AS rate_percent,
    regr_intercept(fee, gross_amt) + rate_percent AS fee_at_100
FROM sales
WHERE gross_amt > 0
GROUP BY store_id, product, installment_kind
HAVING count(*) >= 10 AND count(DISTINCT gross_amt) > 1
