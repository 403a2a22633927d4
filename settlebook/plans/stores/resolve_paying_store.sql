WITH RECURSIVE steps AS (
    SELECT store_id, pay_merchant = sale_merchant AS is_paid,
        if(is_paid, NULL, (SELECT min(store_id) FROM dim_store WHERE sale_merchant = s.pay_merchant)) AS payee
    FROM dim_store s
), chains AS (
    SELECT store_id, if(is_paid, 'resolved', 'unknown_payee') AS state, store_id AS final_store_id, 0 AS hops
    FROM steps WHERE payee IS NULL
    UNION ALL
    SELECT steps.store_id, state, final_store_id, hops + 1 FROM steps JOIN chains ON payee = chains.store_id
)
SELECT store_id, coalesce(state, 'cycle') AS chain_state, final_store_id, hops
FROM dim_store LEFT JOIN chains USING (store_id)
