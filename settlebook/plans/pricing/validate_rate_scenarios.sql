SELECT scenario, count(*) AS rate_rows, count(*) FILTER (NOT has_key OR rate IS NULL) AS incomplete_rows,
    count(*) FILTER (has_key AND copy_no = 2) AS repeated_keys,
    count(*) FILTER (has_key AND (description IS NULL OR installment_kind NOT IN ('a_vista', 'parcelado')))
        AS unmatched_rows,
    incomplete_rows = 0 AND repeated_keys = 0 AS is_valid
FROM (
    SELECT *, product IS NOT NULL AND installment_kind IS NOT NULL AS has_key,
        row_number() OVER (PARTITION BY scenario, product, installment_kind) AS copy_no
    FROM rate_scenarios
) LEFT JOIN dim_product USING (product)
GROUP BY scenario
