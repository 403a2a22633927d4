"""Jobs that group stores by ownership or segment them by payment mix."""

from pyspark.sql import DataFrame, SparkSession

from settlebook.operators import merchants, segments
from settlebook.sources.schemas import ENTRIES
from settlebook.sources.tables import Tables


def merchant_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group stores linked by tax id or merchant codes, to negotiate on their combined volume."""
    tables = Tables(spark, data_dir)
    return merchants.group_linked_stores(tables["dim_store"], tables[ENTRIES])


def resolve_paying_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each store's payee chain to the store that ultimately receives its funds."""
    return merchants.resolve_final_payees(Tables(spark, data_dir)["dim_store"])


def store_segments(
    spark: SparkSession, data_dir: str, *, count: int = 4, min_sales: int = 10
) -> DataFrame:
    """Segment stores by payment mix, so that rate cards can be tailored to each segment."""
    payment_mix = segments.compute_payment_mix(
        Tables(spark, data_dir)[ENTRIES], min_sales
    )
    return segments.with_segments(payment_mix, count)
