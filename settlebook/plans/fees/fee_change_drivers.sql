WITH cells AS (
    SELECT txn_month, product, installment_kind, sum(gross_amt) AS gross, sum(fee) AS fees
    FROM dated_transactions GROUP BY ALL
), months AS (
    SELECT this.txn_month, sum(this.gross) AS gross, sum(this.fees) AS fees,
        coalesce(sum(this.fees - this.gross * (prior.fees / nullif(prior.gross, 0))), 0) AS by_rate
    FROM cells this
    LEFT JOIN cells prior ON prior.txn_month + INTERVAL 1 MONTH = this.txn_month
        AND prior.product = this.product AND prior.installment_kind = this.installment_kind
    GROUP BY this.txn_month
)
SELECT this.txn_month, this.fees AS fee_total, this.fees - prior.fees AS fee_change,
    (this.gross - prior.gross) * (prior.fees / prior.gross) AS volume_effect,
    fee_change - volume_effect - this.by_rate AS mix_effect, this.by_rate AS rate_effect
FROM months this JOIN months prior ON prior.txn_month + INTERVAL 1 MONTH = this.txn_month
WHERE prior.gross <> 0
