"""Access to the input tables and the warehouse."""

from pyspark.sql import DataFrame, SparkSession

from settlebook.sources.extract_files import read_folder_lines
from settlebook.sources.filesystem import Location
from settlebook.sources.schemas import SCHEMAS, WAREHOUSE_TABLES
from settlebook.sources.scratch import new_scratch_path
from settlebook.sources.store import FolderLabels, TableStore


class Tables:
    """Catalog of the tables in a data folder, all read from the same warehouse snapshot.

    A table that the loader has not published there falls back to `<data_dir>/<name>.parquet`.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self._spark = spark
        self._store = TableStore(spark, data_dir)

    def __contains__(self, name: str) -> bool:
        return (
            name in self._store
            or Location(self._spark, self._plain_path(name)).exists()
        )

    def __getitem__(self, name: str) -> DataFrame:
        if name in self._store:
            return self._store.read(name)
        return self._spark.read.schema(SCHEMAS[name].ddl).parquet(
            self._plain_path(name)
        )

    def folders(self, name: str) -> FolderLabels:
        """Return a table's Parquet paths and partition labels; empty if it does not exist."""
        if name in self._store:
            return self._store.folders(name)
        return {self._plain_path(name): None} if name in self else {}

    def _plain_path(self, name: str) -> str:
        return f"{self._store.root}/{name}.parquet"


def read_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read the extract_lines table in `source_dir`, falling back to the lines of its raw files."""
    tables = Tables(spark, source_dir)
    if "extract_lines" in tables:
        return tables["extract_lines"]
    return read_folder_lines(spark, source_dir)


def open_warehouse(spark: SparkSession, warehouse_dir: str) -> TableStore:
    """Open the star schema in `warehouse_dir` for writing.

    A table that has never been published is seeded from `<name>.parquet` in that folder if it
    exists, and starts empty otherwise.
    """
    return _seed_missing_tables(
        TableStore(spark, warehouse_dir), Tables(spark, warehouse_dir)
    )


def copy_warehouse(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> TableStore:
    """Create a shallow clone of the star schema in `data_dir`, to be modified and published.

    The clone references the source's files instead of copying them; changes are written only to
    `target_dir`. Tables that already exist in the clone are left unchanged.
    """
    clone = TableStore(spark, target_dir or new_scratch_path(spark, "warehouse"))
    return _seed_missing_tables(clone, Tables(spark, data_dir))


def _seed_missing_tables(warehouse: TableStore, source: Tables) -> TableStore:
    for name in WAREHOUSE_TABLES:
        if name not in warehouse:
            warehouse.declare(name, SCHEMAS[name].ddl)
            warehouse.attach(name, source.folders(name))
    return warehouse
