SELECT store_id, txn_month, count(*) AS sales, count(*) FILTER (excess IS NULL) AS unpriced_sales,
    count(*) FILTER (excess > 0) AS overcharged_sales,
    coalesce(sum(excess) FILTER (excess > 0), 0) AS overcharged_amt,
    coalesce(sum(excess) FILTER (excess < 0), 0) AS undercharged_amt
FROM (
    SELECT s.store_id, txn_month, fee - round(gross_amt::DECIMAL(25,2) * rate * 0.01, 2) AS excess
    FROM sales s ASOF LEFT JOIN (
        SELECT store_id, product, installment_kind, valid_from, arg_max(rate, rate_id) AS rate
        FROM contract_rates WHERE rate IS NOT NULL GROUP BY ALL
    ) r ON s.store_id = r.store_id AND s.product = r.product AND s.installment_kind = r.installment_kind
        AND s.txn_date >= r.valid_from
)
GROUP BY store_id, txn_month
