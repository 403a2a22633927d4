SELECT row_number() OVER (ORDER BY mdr_percent DESC, product)::INT AS rate_rank,
    product, gross_total, fee_total, mdr_percent
FROM product_totals
WHERE gross_total <> 0
QUALIFY rate_rank <= 3
