"""Versioned Parquet tables with atomic multi-table commits.

Jobs follow the write-then-publish pattern. Spark stages rows in new folders that are invisible
to readers; `publish` then commits one small version file that lists the folders of every
table. A job that fails before that has no visible effect, and since folders are never overwritten
or deleted, readers of older versions are unaffected. A store supports one writer at a time.
"""

import json
from collections.abc import Collection, Iterable, Sequence
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession

from settlebook.sources.filesystem import Location

# Maps the path of each Parquet folder or single file to its partition label, if any.
FolderLabels = dict[str, str | None]

# Jobs that append a small folder with every batch compact them once there are more than this.
MAX_FOLDERS = 32

VERSIONS_DIR = "_versions"

_PARTITION_COLUMN = "part"


class TableStore:
    """The latest version of the tables under `root`, plus this instance's unpublished changes.

    A table is a set of folders. Each may have a partition label, such as its month, so that a job
    can read or overwrite individual partitions. An unlabelled folder may hold rows of any
    partition. `notes` is a small metadata dictionary for counters and progress, published with
    the tables.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = Location(spark, root).uri
        self.version = 0
        self.notes: dict = {}
        self._schemas: dict[str, str] = {}
        self._folders: dict[str, FolderLabels] = {}
        self.catch_up()

    def __contains__(self, name: str) -> bool:
        return name in self._schemas

    def catch_up(self) -> None:
        """Refresh to the latest version if another job has published a newer one."""
        # Versions are consecutive, so an exponential search finds the latest in a few probes.
        latest_version, step = self.version, 1
        while step:
            if self._version_file(latest_version + step).exists():
                latest_version = latest_version + step
                step = step * 2
            else:
                step //= 2
        if latest_version > self.version:
            manifest = json.loads(self._version_file(latest_version).read_text())
            self.version, self.notes = latest_version, manifest["notes"]
            self._schemas.update(manifest["schemas"])
            self._folders.update(manifest["folders"])

    def declare(self, name: str, ddl: str) -> None:
        """Create an empty table if it does not exist."""
        self._schemas.setdefault(name, ddl)
        self._folders.setdefault(name, {})

    def folders(self, name: str, labels: Collection[str] | None = None) -> FolderLabels:
        """Return a table's folders, optionally pruned to those that may hold rows for `labels`."""
        return {
            self._absolute(folder): label
            for folder, label in self._folders[name].items()
            if labels is None or label in labels or (labels and label is None)
        }

    def read(self, name: str, labels: Collection[str] | None = None) -> DataFrame:
        """Read a table, optionally pruned to the folders that may hold rows for `labels`."""
        return self.read_folders(name, self.folders(name, labels))

    def read_folders(self, name: str, folders: Collection[str]) -> DataFrame:
        """Read `folders` using the schema of table `name`."""
        if not folders:
            return create_empty_table(self.spark, self._schemas[name])
        return self.spark.read.schema(self._schemas[name]).parquet(*folders)

    def write(
        self,
        name: str,
        df: DataFrame,
        label: Column | None = None,
        sort_columns: Sequence[str] = (),
    ) -> FolderLabels:
        """Stage `df` in new folders, partitioned by `label`, without attaching them to the table.

        In a partitioned write, the rows within each file are sorted by `sort_columns`.
        """
        if name not in self:
            self.declare(name, get_schema_ddl(df))
        schema_df = create_empty_table(self.spark, self._schemas[name])
        df = df.selectExpr(*schema_df.columns)
        if df.dtypes != schema_df.dtypes:
            raise TypeError(
                f"{name} holds {get_schema_ddl(schema_df)}, not {get_schema_ddl(df)}"
            )

        path = f"{self.root}/{name}/{self.version + 1:08}-{uuid4().hex}"
        if label is None:
            df.write.parquet(path)
            return {path: None}
        sorted_df = df.withColumn(_PARTITION_COLUMN, label).sortWithinPartitions(
            _PARTITION_COLUMN, *sort_columns
        )
        sorted_df.write.partitionBy(_PARTITION_COLUMN).parquet(path)
        return {
            f"{path}/{child}": child.removeprefix(f"{_PARTITION_COLUMN}=")
            for child in Location(self.spark, path).child_names()
            if child.startswith(f"{_PARTITION_COLUMN}=")
        }

    def attach(
        self, name: str, folders: FolderLabels, instead_of: Iterable[str] = ()
    ) -> None:
        """Attach `folders` to a table and detach the folders in `instead_of`."""
        for path in instead_of:
            del self._folders[name][self._relative(path)]
        self._folders[name].update(
            {self._relative(path): label for path, label in folders.items()}
        )

    def append(self, name: str, df: DataFrame, label: Column | None = None) -> None:
        """Append `df` to a table."""
        self.attach(name, self.write(name, df, label))

    def replace(
        self,
        name: str,
        df: DataFrame,
        label: Column | None = None,
        only: Collection[str] | None = None,
    ) -> None:
        """Overwrite the table with `df`, or just the rows that `read(name, only)` returns."""
        staged_folders = self.write(name, df, label)
        self.attach(name, staged_folders, instead_of=self.folders(name, only))

    def publish(self) -> None:
        """Commit all changes atomically. Fails if another writer has published a newer version."""
        manifest = {
            "schemas": self._schemas,
            "folders": self._folders,
            "notes": self.notes,
        }
        self._version_file(self.version + 1).create_text(json.dumps(manifest, indent=1))
        self.version += 1

    def _relative(self, path: str) -> str:
        """Strip the root from paths inside the store, so that the store can be relocated."""
        return (
            path.removeprefix(self.root) if path.startswith(f"{self.root}/") else path
        )

    def _absolute(self, folder: str) -> str:
        return self.root + folder if folder.startswith("/") else folder

    def _version_file(self, version: int) -> Location:
        return Location(self.spark, f"{self.root}/{VERSIONS_DIR}/{version:08}.json")


def get_schema_ddl(df: DataFrame) -> str:
    """Return the schema of `df` as a DDL string for Spark's readers."""
    return ", ".join(f"{name} {data_type}" for name, data_type in df.dtypes)


def create_empty_table(spark: SparkSession, ddl: str) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so joins with it are optimized away."""
    return spark.sql(
        f"SELECT row.* FROM (SELECT CAST(NULL AS STRUCT<{ddl}>) AS row) WHERE FALSE"
    )


def repartition_for_write(df: DataFrame, label: Column) -> DataFrame:
    """Rebalance `df` by `label`: one write task for a small partition, many for a large one."""
    return (
        df.withColumn(_PARTITION_COLUMN, label)
        .hint("rebalance", _PARTITION_COLUMN)
        .drop(_PARTITION_COLUMN)
    )


def collect_distinct_labels(df: DataFrame, label: Column) -> set[str]:
    """Collect the distinct partition labels of `df`. There is at most one per output folder."""
    return {row[0] for row in df.select(label.cast("string")).distinct().collect()}
