WITH books AS (
    SELECT store_id, date_trunc('month', txn_date)::DATE AS booked_in,
        coalesce(f.due_amt, s.due_amt) AS booked, date_trunc('month', s.entry_date)::DATE AS cleared_in,
        if(s.entry_type = 'Liquidação Antecipada', s.prepay_net_amt, s.due_amt) AS received,
        if(s.entry_type = 'Liquidação Antecipada', s.prepay_fee_amt, 0) AS early_fee
    FROM (SELECT * FROM latest_sides WHERE is_forecast) f
    FULL JOIN (SELECT * FROM latest_sides WHERE NOT is_forecast) s
        USING (store_id, txn_nsu, txn_date, installment_no)
), months AS (
    SELECT store_id, unnest(generate_series(
        min(least(booked_in, cleared_in)), (SELECT max(greatest(booked_in, cleared_in)) FROM books),
        INTERVAL 1 MONTH))::DATE AS close_month
    FROM books
    GROUP BY store_id
)
SELECT store_id, close_month,
    sum(if(booked_in < close_month, booked, 0) - if(cleared_in < close_month, booked, 0)) AS opening_amt,
    sum(if(booked_in = close_month, booked, 0)) AS booked_amt,
    sum(if(cleared_in = close_month, received, 0)) AS received_amt,
    sum(if(cleared_in = close_month, early_fee, 0)) AS early_fee_amt,
    sum(if(cleared_in = close_month, booked - received - early_fee, 0)) AS adjustment_amt,
    sum(if(booked_in <= close_month, booked, 0) - if(cleared_in <= close_month, booked, 0)) AS closing_amt
FROM months JOIN books USING (store_id)
GROUP BY store_id, close_month
