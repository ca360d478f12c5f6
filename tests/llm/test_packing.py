import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerhound.llm import queries
from ledgerhound.llm.packing import (
    assemble_sequences,
    split_into_pieces,
    pack_pieces,
    plan_best_fit,
)
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    plain_ids,
    unpack_token_ids,
)
from tests.support import sort_rows, collect_sorted_rows


def reference_best_fit(lengths: list[int], capacity: int) -> list[int]:
    loads = []
    for length in sorted(lengths, reverse=True):
        best_load = max(
            (load for load in loads if load + length <= capacity), default=0
        )
        if best_load:
            loads.remove(best_load)
        loads.append(best_load + length)
    return sorted(loads)


def reference_chunks(
    doc_id: int | None, text: str | None, capacity: int
) -> list[tuple]:
    token_ids = np.array([*plain_ids(text), 0], "<u4")
    bounds = [0, *sorted(range(len(token_ids), 0, -capacity))]
    return [
        (doc_id, n, start, end - start, token_ids[start:end].tobytes())
        for n, (start, end) in enumerate(zip(bounds, bounds[1:]))
    ]


def validate_and_get_bin_loads(placements: list[tuple[int, int, int]]) -> list[int]:
    loads = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == loads[sequence_id]
        loads[sequence_id] += length
    assert list(loads) == list(range(len(loads)))
    return sorted(loads.values())


@given(st.lists(st.integers(1, 24), max_size=120))
@settings(deadline=None, database=None)
def test_histogram_plan_matches_reference_best_fit(lengths):
    placements = [
        (sequence_id + n // per_sequence, offset + n % per_sequence * length, length)
        for length, start, stop, sequence_id, per_sequence, offset in plan_best_fit(
            Counter(lengths), 24
        )
        for n in range(stop - start)
    ]
    assert validate_and_get_bin_loads(placements) == reference_best_fit(lengths, 24)


def test_plan_size_is_bounded_for_large_corpus():
    assert (
        len(
            plan_best_fit({length: 10**12 // length for length in range(1, 2049)}, 2048)
        )
        < 10_000
    )


def test_rejects_piece_exceeding_capacity():
    with pytest.raises(ValueError):
        plan_best_fit({9: 1}, 8)


def test_splits_packs_and_assembles_edge_case_documents(spark):
    pieces_df = split_into_pieces(
        make_documents_df(spark, EDGE_CASE_DOCUMENTS), 512, end_id=0
    )
    packed_df = pack_pieces(
        pieces_df.withColumns(
            dict.fromkeys(["rank", "row", "draw", "offset"], F.lit("mine"))
        ),
        512,
    )
    rows = packed_df.collect()
    expected = sort_rows(
        piece for row in EDGE_CASE_DOCUMENTS for piece in reference_chunks(*row, 512)
    )
    assert sort_rows(row[:5] for row in rows) == expected
    assert {(row.rank, row.row, row.draw) for row in rows} == {("mine",) * 3}
    sequences = {
        row.sequence_id: unpack_token_ids(row.ids)
        for row in assemble_sequences(packed_df).collect()
    }
    assert all(
        sequences[row.sequence_id][row.offset :][: row.length]
        == unpack_token_ids(row.ids)
        for row in rows
    )


def test_empty_input_produces_no_pieces(spark):
    assert (
        pack_pieces(
            split_into_pieces(make_documents_df(spark, []), 8, end_id=0), 8
        ).count()
        == 0
    )


def test_skewed_lengths_are_ranked_without_gaps(spark):
    pieces_df = spark.range(3000).selectExpr(
        "id AS doc_id", "0 AS piece", "if(id % 3 = 0, id % 50 + 1, 7) AS length"
    )
    placements = collect_sorted_rows(
        pack_pieces(pieces_df, 50), "sequence_id", "offset", "length"
    )
    assert validate_and_get_bin_loads(placements) == reference_best_fit(
        [length for (length,) in collect_sorted_rows(pieces_df, "length")], 50
    )


def test_sample_packing_matches_reference_best_fit(spark, sample_corpus):
    texts = collect_sorted_rows(
        queries.read_table(spark, sample_corpus, "documents"), "doc_id", "text"
    )
    expected = [
        (*piece[:4], zlib.crc32(piece[4]))
        for row in texts
        for piece in reference_chunks(*row, 2048)
    ]
    rows = collect_sorted_rows(queries.packed_pieces(spark, sample_corpus))
    assert [row[:5] for row in rows] == expected
    assert validate_and_get_bin_loads(
        [(*row[5:], row[3]) for row in rows]
    ) == reference_best_fit([row[3] for row in rows], 2048)
