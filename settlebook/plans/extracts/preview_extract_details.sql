SELECT file_name, row_number() OVER (PARTITION BY file_name ORDER BY line_no)::INT AS detail_no, line_no,
    text['store_id'] AS store_id, text['txn_nsu'] AS txn_nsu, text['txn_date'] AS txn_date,
    text['product'] AS product, money['gross_amt'] AS gross_amt
FROM parsed_details
QUALIFY detail_no <= 5
