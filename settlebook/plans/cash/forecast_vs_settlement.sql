SELECT *,
    CASE WHEN expected_date IS NULL THEN 'unforecast'
        WHEN settled_date IS NULL AND expected_date < DATE '2024-12-31' THEN 'overdue'
        WHEN settled_date IS NULL THEN 'open'
        WHEN settled_amt <> expected_amt THEN 'amount_differs'
        WHEN settled_date > expected_date THEN 'late'
        WHEN settled_date < expected_date THEN 'early'
        ELSE 'on_time' END AS match_state
FROM receivables
