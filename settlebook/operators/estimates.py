"""Approximate aggregations and sampling that use fixed memory per group, regardless of its size."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    least,
    lit,
    percentile_approx,
    row_number,
    xxhash64,
)

from settlebook.functions.money import percent
from settlebook.functions.terms import SALE_KEY, fee, txn_month
from settlebook.operators.sales import deduplicate_sales, get_positive_sales

# 2 ^ 13 HyperLogLog buckets give a standard error of 1.2 %; small sets are counted almost exactly.
_CARD_SKETCH_BITS = 13
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000


def estimate_distinct_cards(entries: DataFrame) -> DataFrame:
    """Estimate distinct cards per store and month, plus a per-store total with a null month.

    The total merges the monthly sketches, so a card seen in several months counts once.
    """
    # Hash card numbers first because the sketch ignores empty strings.
    sketch = hll_sketch_agg(xxhash64("card_no"), _CARD_SKETCH_BITS)
    return (
        entries.groupBy("store_id", txn_month().alias("month"))
        .agg(sketch.alias("cards"))
        .withColumn("txn_month", explode(array("month", lit(None))))
        .groupBy("store_id", "txn_month")
        .agg(hll_sketch_estimate(hll_union_agg("cards")).alias("approx_cards"))
    )


def estimate_ticket_quantiles(entries: DataFrame) -> DataFrame:
    """Estimate gross amount and fee percentage quantiles for sales with a positive amount."""
    gross_quantiles = percentile_approx(
        col("gross_amt").cast("double"), [0.5, 0.9, 0.99], _QUANTILE_ACCURACY
    )
    rate_quantiles = percentile_approx(
        percent(fee(), "gross_amt"), [0.5, 0.99], _QUANTILE_ACCURACY
    )
    return (
        get_positive_sales(entries)
        .groupBy("product", "installment_kind")
        .agg(
            count("*").alias("sales"),
            gross_quantiles[0].alias("gross_p50"),
            gross_quantiles[1].alias("gross_p90"),
            gross_quantiles[2].alias("gross_p99"),
            rate_quantiles[0].alias("rate_p50"),
            rate_quantiles[1].alias("rate_p99"),
        )
    )


def estimate_top_stores(entries: DataFrame, min_share: float) -> DataFrame:
    """Return stores with at least `min_share` of a month's entries, with approximate counts.

    Only the monthly frequent-items sketches are shuffled. They are sized to keep the error
    below a tenth of `min_share`: every store that reaches the threshold is reported, and no
    store below 0.65 times the threshold is.
    """
    top_k = math.ceil(2 / min_share)
    max_items_tracked = math.ceil(40 / min_share)
    sketch = call_function(
        "approx_top_k", "store_id", lit(top_k), lit(max_items_tracked)
    )
    return (
        entries.groupBy(txn_month().alias("txn_month"))
        .agg(count("*").alias("month_entries"), sketch.alias("top"))
        .select(
            "txn_month",
            inline("top").alias("store_id", "approx_entries"),
            "month_entries",
        )
        .where(col("approx_entries") >= 0.75 * min_share * col("month_entries"))
    )


def stratified_sample(entries: DataFrame, per_stratum: int, seed: int) -> DataFrame:
    """Sample up to `per_stratum` sales per month and product, each with its sampling weight.

    Selecting the sales with the lowest seeded hash makes the sample deterministic.
    Spark applies the rank limit within each task before the shuffle.
    """
    stratum_cols = ["txn_month", "product"]
    sample_window = Window.partitionBy(*stratum_cols).orderBy(
        xxhash64(lit(seed), *SALE_KEY), *SALE_KEY
    )
    sales = deduplicate_sales(entries)
    weight = col("stratum_sales") / least("stratum_sales", lit(per_stratum))
    return (
        sales.withColumn("draw_no", row_number().over(sample_window))
        .where(col("draw_no") <= per_stratum)
        .join(
            sales.groupBy(*stratum_cols).agg(count("*").alias("stratum_sales")),
            stratum_cols,
        )
        .select(*SALE_KEY, "txn_month", "stratum_sales", weight.alias("weight"))
    )
