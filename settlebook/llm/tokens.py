"""Per-document token counts."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit, octet_length

from settlebook.llm.batches import map_texts
from settlebook.llm.bpe import BytePairEncoder, resolve_tokenizer_path


def with_token_counts(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Add `n_bytes` (UTF-8) and `n_tokens` columns for the full `text`, without a shuffle.

    Null text is treated as empty. No BOS or EOS token is added, and a special token appearing in
    the text counts as one token. Other columns and duplicate rows are preserved; existing `n_bytes`
    and `n_tokens` columns are overwritten. The tokenizer file is read only on the driver.
    """
    encoder = BytePairEncoder.from_file(resolve_tokenizer_path(tokenizer_path))
    return docs.withColumns(
        {
            "n_bytes": coalesce(octet_length("text"), lit(0)).cast("long"),
            "n_tokens": map_texts(lambda texts: pa.array(encoder.count(texts)), "long"),
        }
    )
