"""Reconcile the stores' point-of-sale (POS) receipts with the acquirer's records."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_prepend,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    element_at,
    explode,
    expr,
    floor,
    isnotnull,
    isnull,
    lag,
    least,
    lit,
    ltrim,
    nullif,
    pmod,
    posexplode,
    sequence,
    shiftright,
    size,
    sort_array,
    struct,
    translate,
    when,
    xxhash64,
    zip_with,
)

from settlebook.functions.dates import (
    to_epoch_microseconds,
    to_epoch_seconds,
    from_epoch_seconds,
)
from settlebook.functions.money import TOTAL_TYPE
from settlebook.operators.gathering import (
    IS_HOT_COLUMN,
    repartition_by_keys,
    flag_skewed_keys,
)
from settlebook.operators.joins import lookup_join

_MICROS_PER_SECOND = 1_000_000
# Windows are partitioned by time bucket so that a hot (store, amount) key cannot overload a task.
_TIME_BUCKET_SECONDS = 3_600
# NSUs in a burst differ only in this many low bits, which caps a burst at 16,384 NSUs.
_BURST_BITS = 14
# The acquirer's sentinel value for an unknown transaction time.
_UNKNOWN_TIME = "000000"

_STORE_AMOUNT_KEY = ["store_id", "amount"]
_CHARGE_KEY = ["store_id", "card_no", "gross_amt"]


def _normalize_auth_code() -> Column:
    """Uppercase ASCII letters in `auth_code` and strip spaces and leading zeros; null if empty."""
    code = col("auth_code")
    # `translate` is slow and most codes are all digits, so apply it only where needed.
    needs_translate = code.rlike("[a-z ]")
    translated = when(
        needs_translate, translate(code, f"{ascii_lowercase} ", ascii_uppercase)
    )
    return nullif(ltrim(translated.otherwise(code), lit("0")), lit(""))


def _time_bucket(second: Column) -> Column:
    return floor(second / _TIME_BUCKET_SECONDS)


def reconcile_by_nsu(receipts: DataFrame, entries: DataFrame) -> DataFrame:
    """Reconcile receipts with charges per store and transaction number (NSU)."""
    key = ["store_id", "txn_nsu"]
    pos_df = (
        receipts.where(isnotnull("txn_nsu"))
        .select(*key, "receipt_id", "amount")
        .distinct()
    )
    acquirer_df = entries.select(*key, "txn_date", "gross_amt").distinct()
    match_state = (
        when(col("charges") == 0, "till_only")
        .when(col("receipts") == 0, "acquirer_only")
        .when(col("till_amt") == col("acquirer_amt"), "matched")
        .otherwise("amount_differs")
    )
    return (
        pos_df.unionByName(acquirer_df, allowMissingColumns=True)
        .groupBy(*key)
        .agg(
            count("receipt_id").alias("receipts"),
            count("gross_amt").alias("charges"),
            F.sum("amount").cast(TOTAL_TYPE).alias("till_amt"),
            F.sum("gross_amt").cast(TOTAL_TYPE).alias("acquirer_amt"),
        )
        .withColumn("match_state", match_state)
    )


def match_without_nsu(
    receipts: DataFrame, entries: DataFrame, max_seconds: int
) -> DataFrame:
    """Match each receipt that has no NSU to a charge with the same store and amount.

    Matches on authorisation code first, falling back to the nearest time within `max_seconds`.
    Ties go to the lowest NSU.
    """
    micros = col("micros")
    second = (micros - pmod(micros, lit(_MICROS_PER_SECOND))) / _MICROS_PER_SECOND
    missing_nsu = (
        receipts.where(isnull("txn_nsu"))
        .select("receipt_id", *_STORE_AMOUNT_KEY, "auth_code", "sold_at")
        .distinct()
        .withColumn("micros", to_epoch_microseconds(col("sold_at")))
        .withColumns(
            {"code": _normalize_auth_code(), "second": F.round(second).cast("bigint")}
        )
    )
    charges = entries.select(
        "store_id",
        col("gross_amt").alias("amount"),
        "txn_nsu",
        _normalize_auth_code().alias("code"),
        to_epoch_seconds("txn_date", "txn_time").alias("second"),
    )
    by_code = charges.groupBy(*_STORE_AMOUNT_KEY, "code").agg(
        F.min("txn_nsu").alias("code_nsu")
    )
    by_time = _find_adjacent_charges(missing_nsu, charges, max_seconds)

    matched = missing_nsu
    for lookup, key in ((by_code, "code"), (by_time, "second")):
        matched = lookup_join(
            matched,
            lookup,
            [*_STORE_AMOUNT_KEY, key],
            "left",
            spread_by=["receipt_id"],
            key_source=missing_nsu,
        )

    def to_candidate(charge: Column) -> Column:
        distance = F.abs(charge["second"] * _MICROS_PER_SECOND - micros)
        candidate = struct(
            distance.alias("distance"), charge["txn_nsu"].alias("txn_nsu")
        )
        return when(distance <= max_seconds * _MICROS_PER_SECOND, candidate)

    time_nsu = least(to_candidate(col("before")), to_candidate(col("after")))["txn_nsu"]
    matched_by = when(isnotnull("code_nsu"), "auth_code").when(
        time_nsu.isNotNull(), "time"
    )
    return matched.select(
        "receipt_id",
        "store_id",
        matched_by.otherwise("none").alias("matched_by"),
        coalesce("code_nsu", time_nsu).alias("matched_nsu"),
    )


def _find_adjacent_charges(
    receipts: DataFrame, charges: DataFrame, max_seconds: int
) -> DataFrame:
    """Find the last charge at or before each receipt's second, and the next, per store and amount.

    Receipts and charges are merged into one event sequence, with at most one row per second in
    each time bucket. Charges near a bucket boundary are replicated into the adjacent bucket so
    that no match is missed.
    """
    second, margin = col("second"), max_seconds + 1
    events = (
        receipts.select(*_STORE_AMOUNT_KEY, "second", lit(True).alias("has_receipt"))
        .unionByName(
            charges.select(*_STORE_AMOUNT_KEY, "second", "txn_nsu"),
            allowMissingColumns=True,
        )
        .groupBy("second", *_STORE_AMOUNT_KEY)
        .agg(
            F.min("txn_nsu").alias("txn_nsu"),
            bool_or("has_receipt").alias("has_receipt"),
        )
        .withColumn(
            "slot",
            explode(
                sequence(_time_bucket(second - margin), _time_bucket(second + margin))
            ),
        )
        .withColumn("charge", when(isnotnull("txn_nsu"), struct("second", "txn_nsu")))
    )
    time_window = Window.partitionBy("slot", *_STORE_AMOUNT_KEY).orderBy("second")
    prev_charge = coalesce("charge", expr("lag(charge) IGNORE NULLS").over(time_window))
    next_charge = expr("lead(charge) IGNORE NULLS").over(time_window)
    return (
        events.withColumns({"before": prev_charge, "after": next_charge})
        .where(col("has_receipt") & (col("slot") == _time_bucket(second)))
        .select(*_STORE_AMOUNT_KEY, "second", "before", "after")
    )


def _find_duplicate_candidates(entries: DataFrame, max_seconds: int) -> DataFrame:
    """Return the NSU and `second` of entries whose (store, card, amount) key may have duplicates.

    Most keys never have two NSUs within `max_seconds` and are filtered out in a single shuffle.
    Hot keys bypass that shuffle and are always kept, as are keys with a null NSU.
    """
    nsu = col("txn_nsu")
    second = col("second")
    is_hot = col(IS_HOT_COLUMN)
    charges = (
        flag_skewed_keys(entries.where(col("gross_amt") > 0), *_CHARGE_KEY)
        .where(col("txn_time") != _UNKNOWN_TIME)
        .withColumn("second", to_epoch_seconds("txn_date", "txn_time"))
    )
    # One hash sorts faster than three columns, and collisions only add false positives.
    key_hash = xxhash64(*_CHARGE_KEY)
    key_window = Window.partitionBy("key_hash")
    time_window = key_window.orderBy("second")
    gap = second - lag(second).over(time_window)
    is_candidate = (gap <= max_seconds) & (nsu != lag(nsu).over(time_window))
    candidates = (
        repartition_by_keys(charges.where(~is_hot), key_hash)
        .withColumn("key_hash", key_hash)
        .withColumn("is_suspect", is_candidate | nsu.isNull())
        .withColumn("has_suspect", bool_or("is_suspect").over(key_window))
        .where(col("has_suspect"))
    )
    columns = [*_CHARGE_KEY, nsu, second]
    return candidates.select(columns).unionByName(charges.where(is_hot).select(columns))


def _group_into_bursts(charges: DataFrame) -> DataFrame:
    """Group charges into bursts: sorted `nsus` per store, card, amount, second and NSU range."""
    return (
        charges.groupBy(*_CHARGE_KEY, "txn_nsu")
        .agg(F.min("second").alias("second"))
        .dropna(subset="second")
        .groupBy(
            "second", *_CHARGE_KEY, shiftright("txn_nsu", _BURST_BITS).alias("burst")
        )
        .agg(sort_array(collect_list("txn_nsu")).alias("nsus"))
    )


def find_duplicate_charges(entries: DataFrame, max_seconds: int) -> DataFrame:
    """Find charges that follow another with the same store, card and amount within `max_seconds`.

    The window runs over bursts rather than charges, so partitions stay small even if many charges
    share a second. Bursts are also replicated into later time buckets within `max_seconds`, where
    they serve only as possible predecessors.
    """
    second = col("second")
    time_window = Window.partitionBy("slot", *_CHARGE_KEY).orderBy("second", "burst")
    prev_burst_nsu = lag(element_at("nsus", -1)).over(time_window)
    pairs = zip_with(
        "nsus",
        array_prepend("nsus", col("last_before")),
        lambda nsu, prev_nsu: struct(
            nsu.alias("txn_nsu"), prev_nsu.alias("previous_nsu")
        ),
    )
    return (
        _group_into_bursts(_find_duplicate_candidates(entries, max_seconds))
        .withColumn(
            "slot",
            explode(sequence(_time_bucket(second), _time_bucket(second + max_seconds))),
        )
        .withColumns(
            {
                "last_before": prev_burst_nsu,
                "gap": second - lag(second).over(time_window),
            }
        )
        .where(col("slot") == _time_bucket(second))
        .where((col("gap") <= max_seconds) | (size("nsus") > 1))
        .select(*_CHARGE_KEY, "second", "gap", posexplode(pairs).alias("place", "pair"))
        .select(
            *_CHARGE_KEY,
            "pair.txn_nsu",
            from_epoch_seconds(second).alias("charged_at"),
            "pair.previous_nsu",
            when(col("place") == 0, col("gap")).otherwise(0).alias("seconds_apart"),
        )
        .where(isnotnull("txn_nsu") & (col("seconds_apart") <= max_seconds))
    )
