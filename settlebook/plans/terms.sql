-- Relations shared by the cross-check statements, one per paragraph, each using only earlier ones.

sales AS (
    SELECT DISTINCT store_id, txn_nsu, txn_date, brand, product, installment_total, gross_amt, net_amt,
        gross_amt - net_amt AS fee,
        date_trunc('month', txn_date)::DATE AS txn_month,
        if(installment_total > 1, 'parcelado', 'a_vista') AS installment_kind
    FROM settlement_entries
)

product_totals AS (
    SELECT product, description, count(*) AS transactions, sum(gross_amt) AS gross_total,
        sum(net_amt) AS net_total, sum(gross_amt - net_amt) AS fee_total,
        100 * fee_total / nullif(gross_total, 0) AS mdr_percent
    FROM (SELECT DISTINCT txn_nsu, gross_amt, net_amt, product FROM settlement_entries)
    JOIN dim_product USING (product)
    GROUP BY product, description
)

dated_transactions AS (
    SELECT DISTINCT txn_nsu, txn_date, gross_amt, net_amt, installment_total, product,
        gross_amt - net_amt AS fee,
        date_trunc('month', txn_date)::DATE AS txn_month,
        if(installment_total > 1, 'parcelado', 'a_vista') AS installment_kind
    FROM settlement_entries JOIN dim_product USING (product)
)

repriced_transactions AS (
    SELECT *, coalesce(gross_amt::DECIMAL(25,2) * rate * 0.01, fee) AS proposed
    FROM dated_transactions
    LEFT JOIN (VALUES
        ('Visa Débito', 'a_vista', 0.95), ('Master Débito', 'a_vista', 0.95), ('Elo Débito', 'a_vista', 1.30),
        ('Visa Crédito', 'a_vista', 1.74), ('Visa Crédito', 'parcelado', 2.05),
        ('Master Crédito', 'a_vista', 1.74), ('Master Crédito', 'parcelado', 2.05),
        ('Elo Crédito', 'a_vista', 2.04), ('Elo Crédito', 'parcelado', 2.71)
    ) AS card(product, installment_kind, rate) USING (product, installment_kind)
)

valid_scenarios AS (
    SELECT scenario FROM rate_scenarios
    GROUP BY scenario
    HAVING bool_and(product IS NOT NULL AND installment_kind IS NOT NULL AND rate IS NOT NULL)
        AND count(*) = count(DISTINCT (product, installment_kind))
)

scenario_transactions AS (
    SELECT *, coalesce(gross_amt::DECIMAL(25,2) * rate * 0.01, fee) AS proposed
    FROM (SELECT * FROM dated_transactions JOIN valid_scenarios ON true)
    LEFT JOIN rate_scenarios USING (scenario, product, installment_kind)
)

-- The latest forecast and the latest settlement of each receivable.
latest_sides AS (
    SELECT *, entry_type = 'Previsão' AS is_forecast,
        if(installment_total > 1, inst_net_amt, net_amt) AS due_amt
    FROM settlement_entries
    QUALIFY row_number() OVER (
        PARTITION BY store_id, txn_nsu, txn_date, installment_no, is_forecast
        ORDER BY loaded_at DESC, entry_id DESC) = 1
)

receivables AS (
    SELECT store_id, txn_nsu, txn_date, installment_no,
        f.entry_date AS expected_date, f.due_amt AS expected_amt,
        s.entry_date AS settled_date, s.due_amt AS settled_amt
    FROM (SELECT * FROM latest_sides WHERE is_forecast) f
    FULL JOIN (SELECT * FROM latest_sides WHERE NOT is_forecast) s
        USING (store_id, txn_nsu, txn_date, installment_no)
)

latest_attempts AS (
    SELECT *, count(*) OVER (PARTITION BY file_name) AS attempts
    FROM file_log
    QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY processed_at DESC, file_id DESC) = 1
)

inventory AS (
    SELECT file_name, coalesce(in_landing, false) AS in_landing,
        coalesce(in_archive, false) AS in_archive, status
    FROM (
        SELECT file_name, bool_or(place = 'landing') AS in_landing, bool_or(place = 'archive') AS in_archive
        FROM file_listing WHERE NOT is_folder GROUP BY file_name
    ) FULL JOIN latest_attempts USING (file_name)
    WHERE contains(file_name, 'EXTRATO')
)

regular_names AS (
    SELECT file_name, part.feed, try_strptime(part.day, '%Y%m%d')::DATE AS name_date,
        try_cast(part.number AS INT) AS sequence_no
    FROM (
        SELECT file_name, regexp_extract(
            file_name, '^EXTRATO_[A-Za-z]+_([0-9]+)_([0-9]{8})_([0-9]{5})$', ['feed', 'day', 'number']) AS part
        FROM (SELECT file_name FROM file_listing WHERE NOT is_folder UNION SELECT file_name FROM file_log)
    )
    WHERE year(name_date) > 0
)

placed_lines AS (
    SELECT *, line_no = min(line_no) OVER (PARTITION BY file_name) AS is_first,
        line_no = max(line_no) OVER (PARTITION BY file_name) AS is_last,
        starts_with(line, 'CV') AND NOT is_first AND NOT is_last AS is_detail
    FROM extract_lines
)

file_outlines AS (
    SELECT file_name, count(*) AS line_count, count(*) FILTER (is_detail) AS details,
        max(line) FILTER (is_first AND starts_with(line, 'A0')) AS header,
        max(line) FILTER (is_last AND starts_with(line, 'A9')) AS trailer,
        if(regexp_full_match(header[9:16], '[0-9]{8}') AND header[9:12] <> '0000',
            try_strptime(header[9:16], '%Y%m%d')::DATE, NULL) AS generated_on
    FROM placed_lines
    GROUP BY file_name
)

-- Each field of a detail: its position, whether it is zero-filled, and its rule or pattern.
detail_layout AS (
    FROM (VALUES
        ('record_code', 0, 2, false, '.*'), ('store_id', 2, 17, true, '.[0-9]{14}'),
        ('txn_nsu', 17, 29, false, '[0-9]{12}'), ('txn_date', 29, 37, false, 'date'),
        ('txn_time', 37, 43, false, '[0-9]{6}'), ('entry_type', 43, 44, false, '[012]'),
        ('entry_date', 44, 52, false, 'date'), ('product_kind', 52, 53, false, '[CDV]'),
        ('capture_mode', 53, 54, false, '[1-689]'), ('gross_amt', 54, 65, false, 'money'),
        ('discount_amt', 65, 76, false, 'money'), ('net_amt', 76, 87, false, 'money'),
        ('card_no', 87, 106, true, '.*'), ('installment_no', 106, 108, true, '[0-9]{2}'),
        ('installment_total', 108, 110, true, '[0-9]{2}'), ('installment_nsu', 110, 122, true, '[0-9]{12}'),
        ('inst_gross_amt', 122, 133, false, 'money'), ('inst_discount_amt', 133, 144, false, 'money'),
        ('inst_net_amt', 144, 155, false, 'money'), ('bank', 155, 158, false, '.{3}'),
        ('branch', 158, 164, false, '.{6}'), ('account', 164, 175, false, '.{6}'),
        ('auth_code', 175, 187, true, '.*'), ('brand', 187, 190, true, '00[127]'),
        ('product', 190, 193, true, '00[1-9]|01[012]'), ('interchange_fee_amt', 193, 204, false, 'money'),
        ('admin_fee_amt', 204, 215, false, 'money'), ('inst_interchange_amt', 215, 226, false, 'money'),
        ('inst_admin_amt', 226, 237, false, 'money'), ('cross_border_reducer_amt', 237, 248, false, 'money'),
        ('prepay_fee_amt', 248, 259, false, 'money'), ('prepay_net_amt', 259, 270, false, 'money'),
        ('txn_type', 270, 272, false, '00'), ('order_code', 272, 302, false, '.*'),
        ('country', 302, 305, false, 'BRA'), ('reserved', 305, 356, false, '.*'),
        ('sale_merchant', 305, 314, false, '.{9}'), ('pay_merchant', 314, 323, false, '.{9}'),
        ('pay_tax_id', 323, 337, false, '[0-9]{14}'), ('due_date', 337, 345, false, 'date'),
        ('debit_balance_flag', 345, 346, false, 'D?'), ('resend_flag', 346, 347, false, 'R?'),
        ('origin_nsu', 347, 353, false, '[0-9]{1,6}'), ('reserved_tail', 353, 356, false, '.*'),
        ('recv_op_no', 356, 376, false, '(.{20})?'), ('recv_op_seq', 376, 378, false, '.{2}'),
        ('recv_op_type', 378, 379, false, '[CGPRAFEU]?'), ('recv_op_amt', 379, 390, false, 'money'),
        ('record_seq', 390, 397, false, '.{6}')
    ) AS layout(field_name, start, stop, is_filled, rule)
)

-- One row per detail and field.
field_values AS (
    SELECT file_name, line_no, field_name,
        trim(substr(line, start + 1, stop - start),
            list_aggregate([chr(code) FOR code IN [9, 10, 11, 12, 13, 28, 29, 30, 31, 32, 133, 160]],
                'string_agg', '')) AS trimmed,
        if(is_filled, lpad(trimmed, stop - start, '0'), trimmed) AS value,
        CASE WHEN rule <> 'money' THEN NULL
            WHEN regexp_full_match(value, '[0-9]+') THEN try_cast(value AS DECIMAL(13,0)) * 0.01
            WHEN regexp_full_match(value, '[0-9]*\.[0-9]*') AND value <> '.'
                THEN round(try_cast('0' || value || '0' AS DECIMAL(30,12)), 2)
        END::DECIMAL(15,2) AS amount,
        CASE rule WHEN 'money' THEN amount IS NOT NULL
            WHEN 'date' THEN regexp_full_match(value, '[0-9]{8}')
                AND try_strptime(value, '%Y%m%d') IS NOT NULL
                AND value[:4] >= if(field_name = 'txn_date', '2000', '0001')
            ELSE regexp_full_match(value, rule, 's')
        END AS is_valid
    FROM placed_lines JOIN detail_layout ON is_detail
)

-- One row per detail, with its values and its amounts by field name.
parsed_details AS (
    SELECT file_name, line_no,
        map_from_entries(list((field_name, value))) AS text,
        map_from_entries(list((field_name, amount))) AS money
    FROM field_values
    GROUP BY file_name, line_no
)

verdicts AS (
    SELECT file_name, generated_on, details, coalesce(bad_details, 0) AS bad_details, bad_fields,
        CASE WHEN header IS NULL THEN 'no_header'
            WHEN trailer IS NULL THEN 'no_trailer'
            WHEN header[3:8] <> '002.0a' OR header[63:71] <> '000084620' OR generated_on IS NULL
                THEN 'bad_header'
            WHEN details = 0 THEN 'no_details'
            WHEN bad_details > 0 THEN 'bad_fields'
            ELSE 'ok' END AS verdict
    FROM file_outlines
    LEFT JOIN (
        SELECT file_name, count(DISTINCT line_no) AS bad_details,
            string_agg(DISTINCT field_name, chr(10) ORDER BY field_name) AS bad_fields
        FROM field_values WHERE NOT is_valid GROUP BY file_name
    ) USING (file_name)
)

loadable_details AS (
    SELECT file_name, line_no, generated_on, text, money,
        try_strptime(text['txn_date'], '%Y%m%d')::DATE AS txn_date,
        MAP {'001': 'Master', '002': 'Visa', '007': 'Elo'}[text['brand']] AS brand,
        coalesce(MAP {
            '001': 'Visa Crédito', '002': 'Master Crédito', '003': 'Visa Débito',
            '004': 'Master Débito', '005': 'Elo Crédito', '006': 'Elo Débito'
        }[text['product']], 'Outros') AS product
    FROM parsed_details JOIN verdicts USING (file_name)
    WHERE verdict = 'ok'
)

-- What loading each file that has lines gives.
load_outcomes AS (
    SELECT file_name, if(verdict = 'ok', 'SUCESSO', 'ERRO') AS status, nullif(verdict, 'ok') AS reason,
        count(line_no) AS entries,
        coalesce(sum(money['gross_amt']), 0) AS gross_total, coalesce(sum(money['net_amt']), 0) AS net_total,
        min(txn_date) AS first_txn_date, max(txn_date) AS last_txn_date
    FROM verdicts LEFT JOIN loadable_details USING (file_name)
    GROUP BY file_name, verdict
)

stored_by_name AS (
    SELECT file_name, count(DISTINCT file_id) AS attempts, count(entry_id) AS stored_entries,
        coalesce(sum(gross_amt - net_amt), 0) AS stored_fee
    FROM file_log LEFT JOIN settlement_entries USING (file_id)
    GROUP BY file_name
)

receipt_matches AS (
    WITH candidates AS (
        SELECT receipt_id, r.store_id, e.txn_nsu,
            nullif(ltrim(replace(translate(r.auth_code, lower_case, upper(lower_case)), ' ', ''), '0'), '')
                = ltrim(replace(translate(e.auth_code, lower_case, upper(lower_case)), ' ', ''), '0') AS same_code,
            if(regexp_full_match(txn_time, '([01][0-9]|2[0-3])[0-5][0-9][0-5][0-9]') AND txn_time <> '000000',
                txn_date + try_strptime(txn_time, '%H%M%S')::TIME, NULL) AS moment,
            abs(epoch_us(moment) - epoch_us(sold_at)) AS distance
        FROM (SELECT *, 'abcdefghijklmnopqrstuvwxyz' AS lower_case FROM till_receipts WHERE txn_nsu IS NULL) r
        LEFT JOIN settlement_entries e ON e.store_id = r.store_id AND e.gross_amt = r.amount
    )
    SELECT receipt_id, store_id,
        CASE WHEN bool_or(same_code) THEN 'auth_code' WHEN min(distance) <= 300000000 THEN 'time'
            ELSE 'none' END AS matched_by,
        coalesce(
            min(txn_nsu) FILTER (same_code),
            first(txn_nsu ORDER BY distance, txn_nsu) FILTER (distance <= 300000000)) AS matched_nsu
    FROM candidates
    GROUP BY receipt_id, store_id
)

bank_days AS (
    SELECT bank, branch, account, pay_date, coalesce(settled, 0) AS settled_amt,
        coalesce(credited, 0) AS credited_amt, credited_amt - settled_amt AS difference,
        sum(difference) OVER (PARTITION BY bank, branch, account ORDER BY pay_date) AS running_difference
    FROM (
        SELECT bank, branch, account, entry_date AS pay_date,
            sum(if(entry_type = 'Liquidação Antecipada', prepay_net_amt, due_amt)) AS settled
        FROM latest_sides
        WHERE NOT is_forecast AND bank IS NOT NULL AND branch IS NOT NULL AND account IS NOT NULL
        GROUP BY ALL
    ) FULL JOIN (
        SELECT bank, branch, account, credit_date AS pay_date, sum(amount) AS credited
        FROM (SELECT DISTINCT * FROM bank_credits) GROUP BY ALL
    ) USING (bank, branch, account, pay_date)
)
