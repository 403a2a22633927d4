SELECT * FROM product_totals ORDER BY fee_total DESC, product
