"""Ad hoc Spark SQL queries over a data directory."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from settlebook.operators.sales import deduplicate_sales
from settlebook.sources.schemas import ENTRIES, SCHEMAS
from settlebook.sources.tables import Tables


def run_sql(
    spark: SparkSession,
    data_dir: str,
    statement: str,
    *,
    parameters: Mapping[str, object] | None = None,
) -> DataFrame:
    """Run a SQL statement on the tables in `data_dir`, binding `parameters` to `:name` markers.

    Each table is registered as a temporary view of the same name. The `sales` view has one row
    per sale.
    """
    tables = Tables(spark, data_dir)
    for name in SCHEMAS:
        if name in tables:
            tables[name].createOrReplaceTempView(name)
    if ENTRIES in tables:
        deduplicate_sales(tables[ENTRIES]).createOrReplaceTempView("sales")
    return spark.sql(statement, dict(parameters or {}))
