"""Builders for small test tables. All stores, cards and accounts are synthetic."""

from datetime import date, datetime
from decimal import Decimal
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from settlebook.functions.money import AMOUNT_TYPE, RATE_TYPE
from settlebook.functions.terms import FORECAST, STATUS_LOADED, NORMAL_SETTLEMENT
from settlebook.sources.schemas import ENTRIES, SCHEMAS

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    AMOUNT_TYPE: pa.decimal128(15, 2),
    RATE_TYPE: pa.decimal128(9, 4),
}
_DEFAULTS_BY_TYPE = {"string": "", "int": 0, "bigint": 0, AMOUNT_TYPE: 0}
_next_id = count(1)


def make_entry(**overrides) -> dict:
    """Build a forecast entry for a 100.00 credit sale with a 2.00 fee and an auto-incremented ID."""
    type_defaults = {
        name: _DEFAULTS_BY_TYPE.get(dtype)
        for name, dtype in SCHEMAS[ENTRIES].types.items()
    }
    entry_defaults = {
        "entry_id": next(_next_id),
        "file_id": 1,
        "store_id": "S1",
        "txn_nsu": 1,
        "txn_date": date(2024, 3, 5),
        "txn_time": "120000",
        "entry_type": FORECAST,
        "entry_date": date(2024, 4, 4),
        "due_date": date(2024, 4, 4),
        "product_kind": "C",
        "capture_mode": "Pos",
        "brand": "Visa",
        "product": "Visa Crédito",
        "txn_type": "Normal",
        "gross_amt": 100,
        "discount_amt": 2,
        "net_amt": 98,
        "bank": "900",
        "branch": "000001",
        "account": "111111",
        "loaded_at": datetime(2024, 3, 6, 2),
    }
    return type_defaults | entry_defaults | overrides


def make_settlement(**overrides) -> dict:
    """Build the on-time settlement for the sale forecast by `make_entry`."""
    return make_entry(**{"entry_type": NORMAL_SETTLEMENT, **overrides})


def make_attempt(
    file_id: int, file_name: str, status: str = STATUS_LOADED, day: int = 1, **overrides
) -> dict:
    """Build a control table row for a file processed on the given day of March 2024."""
    return {
        "file_id": file_id,
        "file_name": file_name,
        "generated_on": date(2024, 3, 1),
        "processed_at": datetime(2024, 3, day, 2),
        "status": status,
        **overrides,
    }


def make_arrow_table(table_name: str, rows: list) -> pa.Table:
    """Build an Arrow table from dicts or tuples, filling missing columns with nulls."""
    schema = SCHEMAS[table_name]
    rows = [
        row if isinstance(row, dict) else dict(zip(schema.columns, row)) for row in rows
    ]

    def make_column(column_name: str, dtype: str) -> pa.Array:
        values = [row.get(column_name) for row in rows]
        if dtype in (AMOUNT_TYPE, RATE_TYPE):
            values = [
                None if value is None else Decimal(str(value)) for value in values
            ]
        return pa.array(values, _ARROW_TYPES[dtype])

    return pa.table(
        {name: make_column(name, dtype) for name, dtype in schema.types.items()}
    )


def make_df(spark: SparkSession, table_name: str, rows: list) -> DataFrame:
    """Create a DataFrame from `rows` using the schema of `table_name`."""
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), SCHEMAS[table_name].ddl
    )


def write_table(path: Path, table_name: str, rows: list) -> None:
    """Write `rows` to a single Parquet file using the schema of `table_name`."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(table_name, rows), path)


def write_tables(data_dir: Path, **tables: list) -> str:
    """Write the given tables as Parquet files in `data_dir` and return its path."""
    for table_name, rows in tables.items():
        write_table(data_dir / f"{table_name}.parquet", table_name, rows)
    return str(data_dir)


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with nulls last."""
    rows = [tuple(row) for row in df.select(*columns or ["*"]).collect()]
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])
