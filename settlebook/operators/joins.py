"""Skew-tolerant join of a large DataFrame to a lookup table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from settlebook.operators.frames import fits_broadcast

# Keys with more rows than this are salted across multiple tasks.
ROWS_PER_TASK = 500_000
# Minimum salt bucket size as a fraction of all rows. Bounds the broadcast table of hot keys.
MIN_SLICE_SHARE = 1e-6


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: list[str],
    how: str = "inner",
    *,
    spread_by: list[str],
    condition: Column | None = None,
    key_source: DataFrame | None = None,
    rows_per_key: str | None = None,
) -> DataFrame:
    """Join `rows` on `keys` to `lookup`, which should have only a few rows per key.

    A small lookup table is broadcast. Otherwise the join is salted: hot keys are split into buckets
    by a hash of the `spread_by` columns, and only their lookup rows are replicated per bucket.

    `how` is inner, left, left_semi or left_anti; `condition` is an additional join predicate.
    `key_source` optionally provides the same keys as `rows` from a source that is cheaper to count.
    `rows_per_key` names a `lookup` column of precomputed row counts, which skips counting entirely.
    """
    if fits_broadcast(lookup):
        return _join(rows, broadcast(lookup), keys, how, condition)

    # Match on the key hash so that hot keys containing nulls are salted too.
    key_hash = xxhash64(*(col(key).try_cast(dict(rows.dtypes)[key]) for key in keys))
    if rows_per_key:
        counts = lookup.select(key_hash.alias("_key"), col(rows_per_key).alias("count"))
    else:
        count_source = rows if key_source is None else key_source
        counts = count_source.groupBy(key_hash.alias("_key")).count()
    rows_per_salt = counts.select(
        greatest(F.sum("count") * MIN_SLICE_SHARE, lit(ROWS_PER_TASK))
    )
    hot_keys = broadcast(
        counts.select(
            "_key", ceil(col("count") / rows_per_salt.scalar()).alias("_slices")
        )
        .where(col("_slices") > 1)
        .groupBy("_key")
        .agg(F.max("_slices").alias("_slices"))
    )
    num_salts = coalesce("_slices", lit(1))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        return (
            df.withColumn("_key", key_hash)
            .join(hot_keys, "_key", "left")
            .withColumn("_slice", salt)
            .drop("_key", "_slices")
        )

    salted_rows = add_salt(rows, pmod(xxhash64(*spread_by), num_salts))
    salted_lookup = add_salt(lookup, explode(sequence(lit(0), num_salts - 1)))
    return _join(salted_rows, salted_lookup, [*keys, "_slice"], how, condition).drop(
        "_slice"
    )


def _join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: list[str],
    how: str,
    condition: Column | None,
) -> DataFrame:
    if condition is None:
        return rows.join(lookup, keys, how)
    lookup_keys = {key: f"_table_{key}" for key in keys}
    key_conditions = [
        col(key) == col(lookup_key) for key, lookup_key in lookup_keys.items()
    ]
    joined = rows.join(
        lookup.withColumnsRenamed(lookup_keys), [*key_conditions, condition], how
    )
    return joined.drop(*lookup_keys.values())
