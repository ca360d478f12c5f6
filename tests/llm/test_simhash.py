import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from ledgerhound.llm.hashing import shingle_hashes
from ledgerhound.llm.simhash import (
    find_fingerprint_pairs,
    fingerprint_documents,
    fingerprint_similarity,
    simhash,
    with_neighbour_counts,
)
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, make_documents_df, generate_text
from tests.support import sort_rows, collect_sorted_rows


def to_signed_int64(value: int) -> int:
    return value - (value >> 63 << 64)


def reference_simhash(text: str | None) -> int:
    counts = Counter(shingle_hashes((text or "").encode(), 2).tolist())
    terms = np.array(list(counts), np.uint64)
    weights = np.array([count.bit_length() for count in counts.values()])
    return to_signed_int64(
        sum(
            1 << bit
            for bit in range(64)
            if 2 * weights[(terms >> bit) & 1 == 1].sum() > weights.sum()
        )
    )


def hamming_distance(a: int, b: int) -> int:
    return ((a ^ b) % 2**64).bit_count()


@pytest.fixture(scope="module")
def clustered() -> list[int]:
    rng = random.Random(0)
    centres = [rng.getrandbits(64) for _ in range(6)] * 40
    flip_masks = [
        sum(1 << bit for bit in rng.sample(range(64), rng.randrange(4)))
        for _ in centres
    ]
    return [to_signed_int64(centre ^ mask) for centre, mask in zip(centres, flip_masks)]


def test_edge_case_fingerprints_match_reference_simhash(spark):
    rows = [*EDGE_CASE_DOCUMENTS, (8, "ha " * 9 + "ho ho hum"), (9, "word")]
    assert collect_sorted_rows(
        fingerprint_documents(make_documents_df(spark, rows))
    ) == sort_rows((doc_id, reference_simhash(text)) for doc_id, text in rows)
    assert (
        with_neighbour_counts(
            fingerprint_documents(make_documents_df(spark, []))
        ).count()
        == 0
    )


def test_similarity_increases_with_text_overlap(spark):
    rows = [
        (
            num_shared,
            *(
                f"{generate_text(num_shared, n)} {generate_text(200 - num_shared, seed_offset + n)}"
                for seed_offset in (100, 200)
            ),
        )
        for num_shared in (0, 100, 195)
        for n in range(1, 30)
    ]
    pairs_df = spark.createDataFrame(rows, "common int, one string, other string")
    similarity_df = pairs_df.select(
        "common",
        fingerprint_similarity(simhash("one"), simhash("other")).alias("alike"),
    )
    means = [
        mean
        for _, mean in collect_sorted_rows(similarity_df.groupBy("common").avg("alike"))
    ]
    assert means == pytest.approx([0.5, 0.67, 0.93], abs=0.04)


@pytest.mark.parametrize("radius, blocks", [(3, 6), (4, 5)])
def test_finds_each_pair_within_hamming_radius_exactly_once(
    spark, clustered, radius, blocks
):
    actual_df = find_fingerprint_pairs(
        spark.createDataFrame(
            [(fingerprint,) for fingerprint in clustered], "fingerprint long"
        ),
        radius,
        blocks,
    )
    pairs = combinations(sorted(set(clustered)), 2)
    assert collect_sorted_rows(actual_df) == [
        (a, b, hamming_distance(a, b))
        for a, b in pairs
        if hamming_distance(a, b) <= radius
    ]


def test_neighbour_counts_include_duplicates_and_exclude_nulls(spark, clustered):
    fingerprints_df = spark.createDataFrame(
        [(fingerprint, "mine") for fingerprint in [*clustered, None, None]],
        "fingerprint long, count string",
    )
    expected = [
        (
            fingerprint,
            "mine",
            sum(hamming_distance(fingerprint, other) <= 3 for other in clustered) - 1,
        )
        for fingerprint in clustered
    ]
    assert collect_sorted_rows(with_neighbour_counts(fingerprints_df)) == sort_rows(
        [*expected, *[(None, "mine", 0)] * 2]
    )
