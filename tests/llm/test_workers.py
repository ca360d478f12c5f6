import pyarrow as pa
import pytest

from ledgerhound.llm.workers import (
    TRANSFER_BYTES,
    TRANSFER_BYTES_CONF,
    map_batches,
    map_texts,
)
from tests.support import collect_sorted_rows, settings

TEXT_BYTES, TEXTS = 100_000, 300


@pytest.fixture
def texts(spark):
    return spark.range(TEXTS, numPartitions=1).selectExpr(
        "id", f"rpad(string(id), {TEXT_BYTES}, ' ') AS text"
    )


def get_batch_sizes(df) -> list[int]:
    schema = pa.schema({"rows": pa.int64()})
    batch_sizes_df = map_batches(
        df,
        lambda batches: (pa.record_batch([[len(batch)]], schema) for batch in batches),
        schema,
    )
    return [num_rows for (num_rows,) in collect_sorted_rows(batch_sizes_df)]


def test_arrow_batches_respect_transfer_byte_limit(texts):
    sizes = get_batch_sizes(texts)
    assert sum(sizes) == TEXTS and max(sizes) <= TRANSFER_BYTES // TEXT_BYTES + 1


def test_user_configured_transfer_limit_is_preserved(spark, texts):
    with settings(spark, {TRANSFER_BYTES_CONF: "64m"}):
        assert get_batch_sizes(texts) == [TEXTS]


def test_map_texts_combines_transfers_into_larger_batches(texts):
    return_type = pa.struct({"number": pa.int64(), "rows": pa.int64()})

    def tag_with_batch_size(batch: pa.Array) -> pa.Array:
        return pa.array(
            [(int(text), len(batch)) for text in batch.to_pylist()], return_type
        )

    actual = collect_sorted_rows(
        texts.select(
            "id",
            map_texts("text", tag_with_batch_size, return_type, 3 * TRANSFER_BYTES),
        )
    )
    assert [(row_id, parsed_id) for row_id, (parsed_id, _) in actual] == [
        (n, n) for n in range(TEXTS)
    ]
    assert (
        3 * TRANSFER_BYTES
        <= max(num_rows for _, (_, num_rows) in actual) * TEXT_BYTES
        < 5 * TRANSFER_BYTES
    )
