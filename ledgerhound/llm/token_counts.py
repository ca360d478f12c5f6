"""Token counting with an Arrow UDF that returns only lengths. No shuffle is required."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerhound.llm.encoding import BroadcastTokenizer
from ledgerhound.llm.workers import BATCH_BYTES, select_id_and_text, map_texts


def token_count(
    text: Column | str, tokenizer: BroadcastTokenizer, batch_bytes: int = BATCH_BYTES
) -> Column:
    """Return the number of tokens in a text, excluding BOS, EOS and padding tokens."""
    return map_texts(
        text,
        lambda texts: pa.array(tokenizer.encoder().count(texts)),
        pa.int64(),
        batch_bytes,
    )


def count_tokens(
    docs: DataFrame, limit: int, tokenizer_path: str | None = None
) -> DataFrame:
    """Return ``doc_id, n_bytes, n_tokens, over_limit`` for every row, where ``over_limit`` is ``n_tokens > limit``.

    A null or empty text has zero bytes and tokens. Long texts are counted in full, in segments split at safe
    boundaries. Duplicate rows and rows with a null id are counted normally. Other columns are ignored.
    """
    n_tokens = token_count(
        "text", BroadcastTokenizer(docs.sparkSession, tokenizer_path)
    )
    counts_df = select_id_and_text(docs).select(
        "doc_id",
        F.octet_length("text").cast("long").alias("n_bytes"),
        n_tokens.alias("n_tokens"),
    )
    return counts_df.withColumn("over_limit", F.col("n_tokens") > limit)
