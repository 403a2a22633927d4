SELECT product,
    list_max([bound FOR bound IN [0, 20, 50, 100, 200, 500, 1000] IF bound <= gross_amt])
        AS band_from,
    count(*) AS sales, sum(gross_amt) AS gross_total, sum(fee) AS fee_total,
    100 * fee_total / gross_total AS mdr_percent
FROM sales
WHERE gross_amt > 0
GROUP BY product, band_from
