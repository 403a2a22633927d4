"""Co-locate rows by key so that several steps can share a single shuffle.

This only suits keys that are small relative to a partition. Hot keys are flagged so that callers
can keep them distributed.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, pmod, xxhash64

from settlebook.operators.frames import get_shuffle_partitions

IS_HOT_COLUMN = "_is_hot"

_BUCKETS_PER_TASK = 64
# Caps the size of the broadcast bucket table regardless of data volume.
_MAX_BUCKETS = 100_000
# A bucket is hot if its row count exceeds this multiple of the average.
_HOT_KEY_FACTOR = 4


def flag_skewed_keys(rows: DataFrame, *keys: str) -> DataFrame:
    """Add IS_HOT_COLUMN, flagging `keys` that may have too many rows for one partition.

    Rows are counted per hash bucket, which shuffles far less than counting per key. A small key
    that falls in a hot bucket is flagged too, but all rows of a key always get the same flag.
    """
    num_buckets = min(_BUCKETS_PER_TASK * get_shuffle_partitions(rows), _MAX_BUCKETS)
    bucketed = rows.withColumn("_bucket", pmod(xxhash64(*keys), lit(num_buckets)))
    # The unpartitioned window is safe because it has only one row per bucket.
    avg_bucket_size = F.sum("count").over(Window.partitionBy()) / num_buckets
    is_hot = col("count") > _HOT_KEY_FACTOR * avg_bucket_size
    bucket_flags = (
        bucketed.groupBy("_bucket")
        .count()
        .select("_bucket", is_hot.alias(IS_HOT_COLUMN))
    )
    return bucketed.join(broadcast(bucket_flags), "_bucket").drop("_bucket")


def repartition_by_keys(rows: DataFrame, *keys: Column | str) -> DataFrame:
    """Repartition by `keys` so that later groupings that include them need no shuffle.

    The keys must not be hot. Rows are shuffled without partial aggregation, so this uses twice
    the configured number of shuffle partitions.
    """
    return rows.repartition(2 * get_shuffle_partitions(rows), *keys)
