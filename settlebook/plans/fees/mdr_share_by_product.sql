SELECT product,
    CASE WHEN product LIKE '%Crédito' THEN 'credit' WHEN product LIKE '%Débito' THEN 'debit'
        ELSE 'other' END AS family,
    fee_total,
    100 * fee_total / nullif(sum(fee_total) OVER (), 0) AS fee_share,
    100 * sum(fee_total) OVER (PARTITION BY family) / nullif(sum(fee_total) OVER (), 0) AS family_fee_share,
    100 * gross_total / nullif(sum(gross_total) OVER (), 0) AS volume_share
FROM product_totals
