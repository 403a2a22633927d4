SELECT *, lag(txn_nsu) OVER timeline AS previous_nsu,
    date_diff('second', lag(charged_at) OVER timeline, charged_at) AS seconds_apart
FROM (
    SELECT store_id, card_no, gross_amt, txn_nsu,
        min(if(regexp_full_match(txn_time, '([01][0-9]|2[0-3])[0-5][0-9][0-5][0-9]') AND txn_time <> '000000',
            txn_date + try_strptime(txn_time, '%H%M%S')::TIME, NULL)) AS charged_at
    FROM settlement_entries WHERE gross_amt > 0
    GROUP BY store_id, card_no, gross_amt, txn_nsu HAVING charged_at IS NOT NULL
)
WINDOW timeline AS (PARTITION BY store_id, card_no, gross_amt ORDER BY charged_at, txn_nsu)
QUALIFY seconds_apart <= 300
