"""Small synthetic corpora and helpers for the LLM tests."""

import os
import random
from collections.abc import Iterable
from functools import cache
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerhound.llm.queries import reference_sql
from tests.support import assert_same_rows

# Names of the operators' output and intermediate columns.
CONFLICTING_COLUMNS = """
    score lang_pred found row edit chunks version digest sketch component component_id kept count n_tokens n_bytes
    fingerprint length ids start piece sequence_id offset rank draw label path turns a b
""".split()


def words(
    count: int, seed: int | str, letters: str = "abcdefghiklmnoprstué"
) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices(letters, k=rng.randint(2, 8))) for _ in range(count)]


def generate_text(count: int, seed: int | str, **options) -> str:
    return " ".join(words(count, seed, **options))


LONG_TEXT = generate_text(400_000, "long")

EDGE_CASE_DOCUMENTS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n"),
    (4, "12 + 34"),
    (5, "twice the same row"),
    (5, "twice the same row"),
    (6, "one id"),
    (6, "for two texts"),
    (None, "a row without an id"),
    (None, None),
    (7, "\x00 漢字 🙂 <|endoftext|>    İß "),
    (-(2**63), "the lowest id"),
    (2**63 - 1, LONG_TEXT),
]


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Build a DataFrame of ``doc_id`` and ``text``, plus columns whose names collide with those the operators use."""
    schema = pa.schema([("doc_id", pa.int64()), ("text", pa.string())])
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return (
        spark.createDataFrame(table)
        .coalesce(3)
        .withColumns(dict.fromkeys(CONFLICTING_COLUMNS, F.lit("in the way")))
    )


def tokenizer_path(name: str) -> str:
    return str(Path(os.environ["TOKENIZER_DIR"], name))


@cache
def _load_reference_tokenizer() -> Tokenizer:
    return Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json"))


@cache
def plain_ids(text: str | None) -> list[int]:
    """Return the default tokenizer's token IDs for the whole text, encoded without chunking."""
    return _load_reference_tokenizer().encode(text or "", add_special_tokens=False).ids


def unpack_token_ids(packed_ids: bytes) -> list[int]:
    return np.frombuffer(packed_ids, "<u4").tolist()


def assert_matches_sql(actual_df: DataFrame, query_name: str, input_dir: str) -> None:
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark"):
            connection.read_parquet(f"{input_dir}/{table}.parquet").create_view(table)
        expected = connection.sql(reference_sql(query_name))
        assert actual_df.columns == expected.columns
        assert_same_rows(actual_df, expected.fetchall())
