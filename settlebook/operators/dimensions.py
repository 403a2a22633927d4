"""Build rows for the four dimension tables from valid detail records in the warehouse schema."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    col,
    date_format,
    lit,
    min_by,
    month,
    struct,
    unix_date,
    year,
)

from settlebook.operators.joins import lookup_join
from settlebook.sources.scratch import materialize

STORE_ATTRIBUTES = ["sale_merchant", "pay_merchant", "pay_tax_id"]
STORE_FIELDS = ["store_id", *STORE_ATTRIBUTES]
# Source fields for the date, product and payment dimensions.
LABEL_FIELDS = ["txn_date", "product", "brand", "txn_type"]

# Exceeds any file position in a batch, since positions are 32-bit integers.
_POSITIONS_PER_DAY = 2**31


def build_dim_date(details: DataFrame) -> DataFrame:
    """Build one row per transaction date, with its calendar attributes."""
    dates = details.select(col("txn_date").alias("cal_date")).distinct()
    return dates.withColumns(
        {
            "weekday": date_format("cal_date", "EEEE"),
            "cal_month": month("cal_date"),
            "cal_year": year("cal_date"),
        }
    )


def build_dim_store(details: DataFrame) -> DataFrame:
    """Build one row per store, using the attributes of its earliest generated detail record."""
    generation_order = struct("generated_on", "file_name", "line_no")
    return (
        details.groupBy("store_id")
        .agg(min_by(struct(*STORE_ATTRIBUTES), generation_order).alias("first"))
        .select("store_id", "first.*")
    )


def find_first_files_for_new_stores(
    entries: DataFrame, files: DataFrame, dim_store: DataFrame
) -> DataFrame:
    """Return the `files` in a batch that contain the earliest generated entry of a new store.

    `files` must have file_id, generated_on and `place`, the file's position when sorted by name.
    """
    # Encode the order as a single number so the aggregation does not need to sort the entries.
    generation_order = unix_date("generated_on").cast(
        "bigint"
    ) * _POSITIONS_PER_DAY + col("place")
    first_files = (
        entries.join(
            broadcast(files.select("file_id", generation_order.alias("issued"))),
            "file_id",
        )
        .groupBy("store_id")
        .agg(min_by("file_id", "issued").alias("file_id"))
    )
    new_store_file_ids = (
        find_new_dimension_rows(first_files, dim_store).select("file_id").distinct()
    )
    return files.join(broadcast(new_store_file_ids), "file_id", "left_semi")


def build_dim_product(details: DataFrame) -> DataFrame:
    """Build one row per product, using its label as the description since extracts have no other."""
    return (
        details.select("product").distinct().withColumn("description", col("product"))
    )


def build_dim_payment(details: DataFrame) -> DataFrame:
    """Build one row per card brand, with its transaction type."""
    return details.groupBy("brand").agg(F.min("txn_type").alias("payment_kind"))


def find_new_dimension_rows(candidates: DataFrame, dimension: DataFrame) -> DataFrame:
    """Return the candidates not yet in the dimension, using its first column as the join key."""
    return candidates.join(dimension, dimension.columns[0], "left_anti")


def find_store_conflicts(combinations: DataFrame, dim_store: DataFrame) -> DataFrame:
    """Return all merchant code and tax ID variants for stores that have more than one.

    Variants come from the dimension and from the `combinations` of store fields in extracts.
    """
    extract_variants = combinations.withColumn("in_dimension", lit(False))
    dimension_variants = dim_store.withColumns(
        {"in_dimension": lit(True), "details": lit(0)}
    )
    variants = materialize(
        extract_variants.unionByName(dimension_variants, allowMissingColumns=True)
        .groupBy(*STORE_FIELDS)
        .agg(
            bool_or("in_dimension").alias("in_dimension"),
            F.sum("details").alias("details"),
            F.min("generated_on").alias("first_seen"),
            F.max("generated_on").alias("last_seen"),
        )
    )
    conflicting_stores = variants.groupBy("store_id").count().where(col("count") > 1)
    return lookup_join(
        variants,
        conflicting_stores,
        ["store_id"],
        "left_semi",
        spread_by=STORE_ATTRIBUTES,
    )
