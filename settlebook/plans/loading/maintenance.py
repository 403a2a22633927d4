"""Warehouse maintenance between loads: pre-populating dimensions, cleaning and compaction.

The jobs read the warehouse in `data_dir` and write their changes to a working copy in
`target_dir`; pass the same folder for both to modify the warehouse in place. Extracts come from
`input_dir`, or from the extract_lines table. Only files that pass validation are used, and
existing dimension rows are never updated.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from settlebook.operators import cleaning, dimensions, validation
from settlebook.operators.frames import union_all
from settlebook.operators.validation import DEFAULT_EXPECTED_HEADER, ExpectedHeader
from settlebook.plans.loading import upkeep
from settlebook.session import run_concurrently
from settlebook.sources.schemas import ENTRIES, FILE_LOG, QUARANTINE, WAREHOUSE_TABLES
from settlebook.sources.scratch import materialize, scratch_tables, write_output
from settlebook.sources.store import TableStore
from settlebook.sources.tables import Tables, copy_warehouse, read_lines


def _read_field_combinations(
    spark: SparkSession,
    data_dir: str,
    input_dir: str | None,
    fields: list[str],
    expected: ExpectedHeader,
) -> DataFrame:
    if input_dir:
        lines = materialize(read_lines(spark, input_dir))
    else:
        lines = Tables(spark, data_dir)["extract_lines"]
    return validation.field_combinations(
        lines, validation.get_accepted_files(lines, expected), fields
    )


def _extend_dimension(
    warehouse: TableStore, name: str, candidates: DataFrame
) -> DataFrame:
    """Extend a dimension and return all its rows, with is_new flagging the inserted ones."""
    existing = warehouse.read(name).withColumn("is_new", lit(False))
    inserted = upkeep.extend_dimension(warehouse, name, candidates).withColumn(
        "is_new", lit(True)
    )
    return existing.unionByName(inserted)


def upsert_dim_date(
    spark: SparkSession,
    data_dir: str,
    *,
    input_dir: str | None = None,
    target_dir: str | None = None,
    expected: ExpectedHeader = DEFAULT_EXPECTED_HEADER,
) -> DataFrame:
    """Add the transaction dates of new extracts to the date dimension."""
    combinations = _read_field_combinations(
        spark, data_dir, input_dir, ["txn_date"], expected
    )
    warehouse = copy_warehouse(spark, data_dir, target_dir)
    dates = _extend_dimension(
        warehouse, "dim_date", dimensions.build_dim_date(combinations)
    )
    warehouse.publish()
    return dates


def upsert_dim_store(
    spark: SparkSession,
    data_dir: str,
    *,
    input_dir: str | None = None,
    target_dir: str | None = None,
    expected: ExpectedHeader = DEFAULT_EXPECTED_HEADER,
) -> DataFrame:
    """Add the stores first seen in new extracts to the store dimension."""
    combinations = _read_field_combinations(
        spark, data_dir, input_dir, dimensions.STORE_FIELDS, expected
    )
    warehouse = copy_warehouse(spark, data_dir, target_dir)
    stores = _extend_dimension(
        warehouse, "dim_store", dimensions.build_dim_store(combinations)
    )
    warehouse.publish()
    return stores


def upsert_product_and_payment_dims(
    spark: SparkSession,
    data_dir: str,
    *,
    input_dir: str | None = None,
    target_dir: str | None = None,
    expected: ExpectedHeader = DEFAULT_EXPECTED_HEADER,
) -> DataFrame:
    """Add the product and brand labels of new extracts to their dimensions."""
    label_fields = ["product", "brand", "txn_type"]
    combinations = _read_field_combinations(
        spark, data_dir, input_dir, label_fields, expected
    )
    combinations = materialize(combinations.select(*label_fields).distinct())
    warehouse = copy_warehouse(spark, data_dir, target_dir)
    products = _extend_dimension(
        warehouse, "dim_product", dimensions.build_dim_product(combinations)
    )
    payments = _extend_dimension(
        warehouse, "dim_payment", dimensions.build_dim_payment(combinations)
    )
    warehouse.publish()
    return (
        products.select(lit("product"), "*")
        .union(payments.select(lit("payment"), "*"))
        .toDF("dimension", "label", "attribute", "is_new")
    )


def store_attribute_conflicts(
    spark: SparkSession,
    data_dir: str,
    *,
    input_dir: str | None = None,
    expected: ExpectedHeader = DEFAULT_EXPECTED_HEADER,
) -> DataFrame:
    """Find stores whose codes or payee differ between extracts or from the dimension.

    A load keeps the first variant it sees, so these conflicts need manual review.
    """
    combinations = _read_field_combinations(
        spark, data_dir, input_dir, dimensions.STORE_FIELDS, expected
    )
    return dimensions.find_store_conflicts(
        combinations, Tables(spark, data_dir)["dim_store"]
    )


def clean_warehouse(
    spark: SparkSession,
    data_dir: str,
    *,
    target_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Move duplicates, negative amounts and entries from void loads to `quarantined_entries`.

    The dates, products and brands of valid entries are added to the dimensions. Unknown stores
    cannot be added, as entries lack merchant codes, and are written as `unknown_stores`. Returns
    every valid and quarantined entry with its outcome. The job is idempotent.
    """
    warehouse = copy_warehouse(spark, data_dir, target_dir)
    entries = upkeep.read_entries_with_source_file(warehouse)
    file_log = warehouse.read(FILE_LOG)
    with scratch_tables(spark) as materialize_scratch:
        rejected = materialize_scratch(
            cleaning.find_rejected_entries(
                entries, file_log, materialize_scratch, ["stored_in"]
            )
        )
        original_entries = upkeep.delete_entries(warehouse, rejected, "entry_id")
        warehouse.append(
            QUARANTINE, original_entries.join(rejected.drop("stored_in"), "entry_id")
        )

    valid_entries = warehouse.read(ENTRIES)
    stores = valid_entries.groupBy("store_id").agg(count("*").alias("entries"))
    unknown_stores = dimensions.find_new_dimension_rows(
        stores, warehouse.read("dim_store")
    )
    run_concurrently(
        spark,
        partial(upkeep.extend_label_dimensions, warehouse, valid_entries),
        partial(write_output, unknown_stores, output_dir, "unknown_stores"),
    )
    warehouse.publish()
    all_entries = union_all(
        [
            valid_entries.withColumn("outcome", lit(cleaning.KEPT)),
            warehouse.read(QUARANTINE),
        ]
    )
    return all_entries.select(
        "entry_id", "file_id", "gross_amt", "net_amt", "outcome", "kept_entry_id"
    )


def compact_warehouse(
    spark: SparkSession, data_dir: str, *, target_dir: str | None = None
) -> DataFrame:
    """Compact the small folders created by daily loads, and return each table's row count.

    Entries migrated from plain Parquet are also partitioned by file id range, so that later
    lookups of a file scan only its range.
    """
    warehouse = copy_warehouse(spark, data_dir, target_dir)
    upkeep.compact_entry_folders(warehouse)
    upkeep.compact_fragmented_tables(warehouse, max_folders=1)
    warehouse.publish()
    return union_all(
        warehouse.read(name).agg(
            lit(name).alias("table_name"), count("*").alias("row_count")
        )
        for name in WAREHOUSE_TABLES
    )
