"""Streaming the rows of a partition through Python, for work that expressions cannot do.

This module travels with the tasks that use it.
"""

import sys
from collections.abc import Callable, Iterable, Iterator
from itertools import islice

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_ROWS_PER_BATCH = 10_000


def iter_arrow_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """The rows of Arrow batches, as tuples."""
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def map_partition_rows(
    rows: DataFrame, transform: Callable[[Iterator[tuple]], Iterable[tuple]], ddl: str
) -> DataFrame:
    """The small rows that `transform` makes of those of each partition, passed in Arrow batches."""
    schema = to_arrow_schema(StructType.fromDDL(ddl))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results = iter(transform(iter_arrow_rows(batches)))
        while some := list(islice(results, _ROWS_PER_BATCH)):
            yield pa.record_batch(list(zip(*some)), schema=schema)

    return rows.mapInArrow(run, ddl)
