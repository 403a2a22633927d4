SELECT *, sum(expected_amt) OVER (PARTITION BY store_id ORDER BY pay_date) AS cumulative_amt
FROM (
    SELECT store_id, expected_date AS pay_date, count(*) AS receivables, sum(expected_amt) AS expected_amt
    FROM receivables
    WHERE settled_date IS NULL AND expected_date > DATE '2024-12-31'
    GROUP BY store_id, expected_date
)
