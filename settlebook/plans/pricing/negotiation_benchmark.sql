SELECT *, count(*) OVER peer_group AS peers, median(mdr_percent) OVER peer_group AS median_percent,
    gross_total * median_percent / 100 AS fee_at_median
FROM (
    SELECT store_id, product, installment_kind, sum(gross_amt) AS gross_total, sum(fee) AS fee_total,
        100 * fee_total / gross_total AS mdr_percent
    FROM sales GROUP BY store_id, product, installment_kind HAVING gross_total > 0
)
WINDOW peer_group AS (PARTITION BY product, installment_kind)
