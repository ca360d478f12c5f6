import random
from itertools import combinations

import numpy as np
import pytest

from ledgerhound.llm import minhash, queries
from ledgerhound.llm.minhash import (
    MinHashConfig,
    drop_near_duplicates,
    find_near_duplicate_groups,
    minhash_signature,
)
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    LONG_TEXT,
    assert_matches_sql,
    make_documents_df,
    generate_text,
    words,
)
from tests.support import sort_rows, collect_sorted_rows


def cluster_brute_force(texts: list[str]) -> list[tuple]:
    tokenized = [text.lower().split() for text in texts]
    shingles = [
        set(zip(*(tokens[n:] for n in range(min(5, len(tokens))))))
        for tokens in tokenized
    ]
    groups = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if (
            groups[a] != groups[b]
            and shingles[a]
            and 100 * len(shingles[a] & shingles[b])
            >= 80 * len(shingles[a] | shingles[b])
        ):
            low, high = sorted((groups[a], groups[b]))
            groups = [low if group == high else group for group in groups]
    return [(n, len(shingles[n]), group, group == n) for n, group in enumerate(groups)]


def replace_random_words(base_words: list[str], num_edits: int, seed: int) -> str:
    replacements = dict(
        zip(
            random.Random(seed).sample(range(len(base_words)), num_edits),
            words(num_edits, seed),
        )
    )
    return " ".join(
        replacements.get(index, word) for index, word in enumerate(base_words)
    )


def test_signature_agreement_estimates_jaccard_similarity():
    shingles = np.random.default_rng(0).integers(0, 2**64, (50, 500), np.uint64)
    agreement = [
        np.mean(minhash_signature(row[:450], 200) == minhash_signature(row[50:], 200))
        for row in shingles
    ]
    assert (
        np.mean(agreement) == pytest.approx(0.8, abs=0.015) and np.std(agreement) < 0.04
    )


def test_groups_match_brute_force_clustering(spark):
    base = words(120, "base")
    chain = words(220, "chain")
    boundary = words(104, "edge")
    texts = [replace_random_words(base, 1 + n % 3, n) for n in range(150)]
    texts += [" ".join(chain[n : n + 100]) for n in range(0, 120, 8)]
    texts += [
        " ".join(boundary),
        " ".join(boundary[:84]),
        " ".join(boundary[21:]),
        "Two words",
        "two\n WORDS",
        "two",
    ]
    random.Random(0).shuffle(texts)
    assert collect_sorted_rows(
        find_near_duplicate_groups(make_documents_df(spark, enumerate(texts)))
    ) == cluster_brute_force(texts)


def test_finds_duplicates_when_first_bucket_member_is_dissimilar(spark):
    shared_prefix = generate_text(300, "shared")
    texts = [
        shared_prefix,
        *(f"{shared_prefix} {generate_text(90, n // 2)} {n}" for n in range(20)),
    ]
    groups_df = find_near_duplicate_groups(
        make_documents_df(spark, enumerate(texts)), MinHashConfig(bands=2, rows=1)
    )
    assert collect_sorted_rows(groups_df) == cluster_brute_force(texts)


def test_large_buckets_avoid_all_pairs_comparison(spark, monkeypatch):
    pair_counts = []
    original_confirmed = minhash._confirmed

    def count_and_confirm(pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return original_confirmed(pairs_df, *args)

    monkeypatch.setattr(minhash, "_confirmed", count_and_confirm)
    base = words(150, "base")
    passage = generate_text(100, "passage")
    texts = [
        text
        for n in range(600)
        for text in (
            replace_random_words(base, 1, n),
            f"{passage} {generate_text(20, n)}",
            "a copy",
        )
    ]
    groups_df = find_near_duplicate_groups(make_documents_df(spark, enumerate(texts)))
    assert groups_df.where("kept").count() == 602 and sum(pair_counts) < 10 * len(texts)


def test_grouping_handles_edge_cases(spark):
    rows = collect_sorted_rows(
        find_near_duplicate_groups(
            make_documents_df(
                spark,
                [*EDGE_CASE_DOCUMENTS, (8, LONG_TEXT[999:]), (9, ""), (10, "ONE id")],
            )
        )
    )
    assert [row for row in rows if not row[3]] == [
        (10, 1, 6, False),
        (2**63 - 1, 399_996, 8, False),
    ]
    assert len(rows) == len(EDGE_CASE_DOCUMENTS) + 3 and {
        (1, 0, 1, True),
        (9, 0, 9, True),
        (None, 1, None, True),
    } < set(rows)
    assert drop_near_duplicates(make_documents_df(spark, [])).count() == 0


def test_dedup_keeps_one_row_per_group_with_all_columns(spark):
    docs_df = make_documents_df(
        spark, [*EDGE_CASE_DOCUMENTS[:-1], (20, "twice the SAME row")]
    )
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns and collect_sorted_rows(
        deduped_df, "doc_id", "text"
    ) == sort_rows(set(EDGE_CASE_DOCUMENTS[:-1]))


def test_sample_matches_reference_sql(spark, sample_corpus):
    assert_matches_sql(
        queries.near_duplicates(spark, sample_corpus), "near_duplicates", sample_corpus
    )
