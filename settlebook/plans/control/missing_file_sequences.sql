SELECT feed, sequence_no + 1 AS first_missing,
    lead(sequence_no) OVER (PARTITION BY feed ORDER BY sequence_no) - 1 AS last_missing,
    last_missing - sequence_no AS missing_files
FROM regular_names
QUALIFY missing_files > 0
