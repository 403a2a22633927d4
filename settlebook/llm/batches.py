"""Helpers for applying vectorized functions to a text column in slices of bounded size."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8

from settlebook.llm.ragged import lengths_to_offsets

# Working memory scales with this size or with the longest text, since texts are never split.
BYTES_PER_SLICE = 6 * 2**20


def sanitize_text(column: Column | str = "text") -> Column:
    """Make text safe for Python: null becomes an empty string and invalid UTF-8 becomes U+FFFD."""
    return make_valid_utf8(coalesce(column, lit("")))


def iter_text_slices(texts: pa.Array) -> Iterator[pa.StringArray]:
    """Yield consecutive slices of about BYTES_PER_SLICE each, without splitting any text."""
    offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy())[:-1]
    boundaries = (np.flatnonzero(np.diff(offsets // BYTES_PER_SLICE)) + 1).tolist()
    for start, end in zip([0, *boundaries], [*boundaries, len(texts)]):
        yield texts[start:end].cast(pa.string())


def map_texts(
    func: Callable[[pa.StringArray], pa.Array],
    return_type: str,
    column: Column | str = "text",
) -> Column:
    """Apply `func` to a text column as an Arrow UDF. It must return one value per input text."""

    @arrow_udf(return_type)
    def process_batch(texts: pa.Array) -> pa.Array:
        results = pa.concat_arrays(
            [func(text_slice) for text_slice in iter_text_slices(texts)]
        )
        pa.default_memory_pool().release_unused()
        return results

    # Mark as nondeterministic, or the optimizer inlines the UDF into filters and runs it twice.
    return process_batch.asNondeterministic()(sanitize_text(column))


def struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Build a StructArray from equal-length arrays, one per field."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
