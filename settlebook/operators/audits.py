"""Data quality audits of the star schema. Parquet enforces no constraints, so these jobs check them.

`tables` maps each warehouse table name to its DataFrame.
"""

from collections.abc import Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    length,
    lit,
    when,
)

from settlebook.functions.money import TOTAL_TYPE, sum_amount
from settlebook.functions.terms import (
    STATUS_FAILED,
    STATUS_INTERRUPTED,
    STATUS_LOADED,
    RECEIVABLE_KEY,
    due_amount,
    fee,
    has_installments,
    has_status,
    is_early,
)
from settlebook.functions.text import is_longer_than, is_tax_id
from settlebook.operators.frames import union_all
from settlebook.operators.joins import lookup_join
from settlebook.sources.schemas import (
    ARCHIVE_PATH_LIMIT,
    ENTRIES,
    ENTRY_TEXT_LIMITS,
    FILE_LOG,
    SCHEMAS,
    WAREHOUSE_TABLES,
)

Warehouse = Mapping[str, DataFrame]

# Maps each foreign key column of the entries table to the table it references.
FOREIGN_KEYS = {
    "store_id": "dim_store",
    "product": "dim_product",
    "brand": "dim_payment",
    "file_id": FILE_LOG,
}


def _constraints() -> dict[str, dict[str, Column]]:
    """Return each table's checks as a mapping from check name to violation condition."""
    too_long = (
        is_longer_than(column, limit) for column, limit in ENTRY_TEXT_LIMITS.items()
    )
    return {
        FILE_LOG: {
            "log_status": ~has_status(STATUS_LOADED, STATUS_FAILED, STATUS_INTERRUPTED),
            "log_path_length": is_longer_than("archive_path", ARCHIVE_PATH_LIMIT),
        },
        "dim_date": {
            "date_month": ~col("cal_month").between(1, 12),
            "date_year": col("cal_year") < 2000,
        },
        "dim_store": {
            "tax_id_length": length("pay_tax_id") != 14,
            "tax_id_digits": ~is_tax_id("pay_tax_id"),
        },
        ENTRIES: {
            "entry_gross": col("gross_amt") < 0,
            "entry_net": col("net_amt") < 0,
            "entry_text_length": reduce(or_, too_long),
        },
    }


def find_check_violations(tables: Warehouse) -> DataFrame:
    """Return one row per check violation, with the violating row's key as a string."""
    return union_all(
        tables[table]
        .where(reduce(or_, checks.values()))
        .select(
            lit(table).alias("table_name"),
            col(SCHEMAS[table].key).cast("string").alias("row_key"),
            *(is_violated.alias(name) for name, is_violated in checks.items()),
        )
        .unpivot(["table_name", "row_key"], list(checks), "check_name", "is_violated")
        .where(col("is_violated"))
        .select("check_name", "table_name", "row_key")
        for table, checks in _constraints().items()
    )


def summarize_checks(tables: Warehouse, violations: DataFrame) -> DataFrame:
    """Count the rows checked and the violations for every check, including those that passed."""
    checks = union_all(
        tables[table]
        .agg(count("*").alias("rows_checked"))
        .select(explode(lit(list(table_checks))).alias("check_name"), "rows_checked")
        for table, table_checks in _constraints().items()
    )
    violation_counts = violations.groupBy("check_name").agg(
        count("*").alias("violations")
    )
    return checks.join(violation_counts, "check_name", "left").fillna(0)


def find_foreign_key_violations(tables: Warehouse) -> DataFrame:
    """Return each orphaned foreign key value with its entry count and gross total."""
    join_key = ["key_column", "missing_value"]
    referenced_keys = (
        tables[ENTRIES]
        .select("gross_amt", *(col(key).cast("string") for key in FOREIGN_KEYS))
        .unpivot("gross_amt", list(FOREIGN_KEYS), *join_key)
        .groupBy(*join_key)
        .agg(count("*").alias("entries"), sum_amount("gross_amt").alias("gross_total"))
    )
    existing_keys = union_all(
        tables[table].select(lit(key), col(key).cast("string")).toDF(*join_key)
        for key, table in FOREIGN_KEYS.items()
    )
    return referenced_keys.join(existing_keys, join_key, "left_anti")


def check_key_uniqueness(tables: Warehouse) -> DataFrame:
    """Count duplicates for each key that should be unique.

    Besides every table's primary key, checks that each file is loaded only once and that each
    receivable has at most one entry of each type.
    """
    primary_keys = {table: SCHEMAS[table].key for table in WAREHOUSE_TABLES}
    key_dfs = {key: tables[table].select(key) for table, key in primary_keys.items()}
    key_dfs["loaded_file_name"] = (
        tables[FILE_LOG].where(has_status(STATUS_LOADED)).select("file_name")
    )
    key_dfs["entry_business_key"] = tables[ENTRIES].select(
        *RECEIVABLE_KEY, "entry_type"
    )
    metrics = [
        coalesce(F.sum("count"), lit(0)).alias("row_count"),
        count("*").alias("distinct_keys"),
        count_if(col("count") > 1).alias("repeated_keys"),
    ]
    return union_all(
        df.groupBy(df.columns).count().agg(lit(name).alias("key_name"), *metrics)
        for name, df in key_dfs.items()
    ).withColumn("surplus_rows", col("row_count") - col("distinct_keys"))


def find_amount_mismatches(entries: DataFrame) -> DataFrame:
    """Return one row per entry and failed amount consistency check."""
    discount = col("discount_amt")
    interchange = col("interchange_fee_amt")
    admin = col("admin_fee_amt")
    installment_fee = col("inst_gross_amt") - col("inst_net_amt")
    prepay_total = col("prepay_fee_amt") + col("prepay_net_amt")
    is_itemized = (interchange != 0) | (admin != 0)
    # Each difference should be 0, and is null where its check does not apply.
    differences = {
        "sale_net": fee() - discount,
        "installment_net": when(
            has_installments(), installment_fee - col("inst_discount_amt")
        ),
        "fee_components": when(is_itemized, discount - interchange - admin),
        "early_net": when(is_early(), due_amount() - prepay_total),
    }
    id_cols = ["entry_id", "file_id"]
    return (
        entries.select(
            *id_cols,
            *(difference.alias(name) for name, difference in differences.items()),
        )
        .unpivot(id_cols, list(differences), "check_name", "difference")
        .where(col("difference") != 0)
        .select("entry_id", "check_name", "file_id", col("difference").cast(TOTAL_TYPE))
    )


def star_entries(tables: Warehouse) -> DataFrame:
    """Left join entries to their dimensions and the file log; unmatched attributes are null."""
    dimensions = {
        "txn_date": tables["dim_date"].select(
            col("cal_date").alias("txn_date"), "weekday"
        ),
        "product": tables["dim_product"],
        "brand": tables["dim_payment"],
        "store_id": tables["dim_store"].select("store_id", "pay_tax_id"),
        "file_id": tables[FILE_LOG].select("file_id", "file_name", "status"),
    }
    joined = entries = tables[ENTRIES]
    for key, table in dimensions.items():
        joined = lookup_join(
            joined, table, [key], "left", spread_by=["entry_id"], key_source=entries
        )
    return joined.select(
        "entry_id",
        "txn_date",
        "weekday",
        "entry_type",
        "store_id",
        "pay_tax_id",
        "product",
        "description",
        "brand",
        "payment_kind",
        "file_name",
        col("status").alias("file_status"),
        "gross_amt",
        "net_amt",
    )
