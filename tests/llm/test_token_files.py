import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerhound.llm import elias_fano, queries
from ledgerhound.llm.token_files import TokenShard, read_token_files, write_token_files
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    plain_ids,
    generate_text,
    unpack_token_ids,
)
from tests.support import collect_sorted_rows


@given(st.lists(st.integers(0, 2**64 - 1) | st.integers(0, 40)).map(sorted))
@settings(deadline=None, database=None)
def test_elias_fano_round_trips_sorted_values(values):
    assert (
        list(elias_fano.EliasFano(elias_fano.encode(np.array(values, np.uint64))))
        == values
    )


def test_encoded_offset_size_is_near_theoretical_minimum():
    offsets = np.cumsum(np.random.default_rng(0).integers(1, 2000, 50_000))
    encoded = elias_fano.encode(offsets)
    assert 8 * len(encoded) / len(offsets) < np.log2(offsets[-1] / len(offsets)) + 2.3
    for start, stop in [
        (0, 50_000),
        (255, 257),
        (256, 512),
        (49_999, 50_000),
        (1000, 1001),
    ]:
        assert (
            elias_fano.EliasFano(encoded).select(start, stop).tolist()
            == offsets[start:stop].tolist()
        )


def test_elias_fano_rejects_descending_values():
    with pytest.raises(ValueError):
        elias_fano.encode(np.array([2, 1]))


def test_edge_case_documents_round_trip(spark, output):
    write_token_files(
        make_documents_df(spark, EDGE_CASE_DOCUMENTS), output, end_id=70_000
    )
    documents = sorted(
        EDGE_CASE_DOCUMENTS,
        key=lambda row: (row[0] is not None, row[0] or 0, row[1] or ""),
    )
    expected_ids = [[*plain_ids(text), 70_000] for _, text in documents]
    actual_rows = read_token_files(spark, output).orderBy("start").collect()
    assert [row.doc_id for row in actual_rows] == [doc_id for doc_id, _ in documents]
    assert [row.start for row in actual_rows] == [
        0,
        *accumulate(map(len, expected_ids)),
    ][:-1]
    assert [unpack_token_ids(row.ids) for row in actual_rows] == expected_ids


def test_empty_input_writes_no_shards_and_overwrite_is_rejected(spark, output):
    write_token_files(make_documents_df(spark, []), output, end_id=2)
    assert read_token_files(spark, output).count() == 0
    with pytest.raises(FileExistsError):
        write_token_files(make_documents_df(spark, []), output, end_id=2)


def test_shards_are_raw_arrays_with_random_access(spark, output):
    texts = [generate_text(3000, n % 5) for n in range(400)]
    write_token_files(
        make_documents_df(spark, enumerate(texts)),
        output,
        end_id=2,
        shard_tokens=100_000,
    )
    shard_paths = sorted(Path(output, "shards").glob("*.tokens"))
    assert any(path.name.split("-")[1] != "0000000" for path in shard_paths)
    with TokenShard(str(shard_paths[0])) as shard:
        assert shard.ids(3, 4).tolist() == [*plain_ids(texts[3]), 2]
        assert np.fromfile(shard_paths[0], "<u2", shard.boundaries[1]).tolist() == [
            *plain_ids(texts[0]),
            2,
        ]

    # Simulate a partial shard left by a failed task.
    partial_path = shard_paths[0].with_name("0000000-0000000-lost.tokens")
    partial_path.write_bytes(shard_paths[0].read_bytes()[:999])
    assert collect_sorted_rows(read_token_files(spark, output), "doc_id") == [
        (n,) for n in range(400)
    ]
    with pytest.raises(ValueError):
        TokenShard(str(partial_path))


def test_sample_corpus_is_stored_in_doc_id_order(spark, sample_corpus):
    expected, offset = [], 0
    for doc_id, text in collect_sorted_rows(
        queries.read_table(spark, sample_corpus, "documents"), "doc_id", "text"
    ):
        ids = np.array([*plain_ids(text), 2], "<u4")
        expected.append((doc_id, offset, len(ids), zlib.crc32(ids)))
        offset += len(ids)
    assert (
        collect_sorted_rows(queries.token_file_index(spark, sample_corpus)) == expected
    )
