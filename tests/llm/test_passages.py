import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerhound.llm import queries
from ledgerhound.llm.passages import (
    CHUNK_WORDS,
    EDGE_WORDS,
    find_chunk_boundaries,
    remove_repeated_passages,
    apply_passage_dedup,
)
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    LONG_TEXT,
    make_documents_df,
    generate_text,
)
from tests.support import sort_rows, get_query_plan, collect_sorted_rows

WORDS = st.text("abé", min_size=1, max_size=4)


@given(
    st.lists(WORDS, min_size=50, max_size=70),
    st.lists(st.lists(WORDS, max_size=20), min_size=4, max_size=4),
)
@settings(deadline=None, database=None)
def test_inner_chunk_boundaries_are_independent_of_context(passage, contexts):
    inner_boundaries = []
    for prefix, suffix in (contexts[:2], contexts[2:]):
        boundaries = find_chunk_boundaries(
            " ".join(prefix + passage + suffix).encode()
        )[0] - len(prefix)
        assert np.diff(boundaries).max() <= CHUNK_WORDS
        inner_boundaries.append(
            {int(boundary) for boundary in boundaries if 0 < boundary < len(passage)}
        )
    shared_boundaries = inner_boundaries[0] & inner_boundaries[1]
    assert max(shared_boundaries) - min(shared_boundaries) >= len(passage) - EDGE_WORDS


def test_keeps_repeated_passage_only_in_first_document(spark):
    passage = generate_text(50, "passage")
    short_phrase = generate_text(30, "saying")
    rows = [
        (
            n,
            f"{generate_text(n % 40, n)} A{n} {passage} B{n} {generate_text(30, 500 + n)} C{n} {short_phrase}",
        )
        for n in range(1, 300)
    ]
    results = collect_sorted_rows(
        remove_repeated_passages(make_documents_df(spark, rows[::-1]))
    )
    assert results[0] == (*rows[0], 0, [])
    for (n, original), (_, deduped, num_removed, [(start, end)]) in zip(
        rows[1:], results[1:], strict=True
    ):
        assert (
            deduped == original[:start] + original[end:] and num_removed == end - start
        )
        assert (
            original[start:end].strip() in passage
            and len(original[start:end].split()) >= 50 - EDGE_WORDS
        )


def test_preserves_short_overlaps_and_intra_document_repeats(spark):
    words = generate_text(200, "patchwork").split()
    rows = [(n, " ".join(words[n : n + 28])) for n in range(180)]
    rows += [(200, " ".join(words)), (201, f"{generate_text(80, 1)} " * 3)]
    assert (
        collect_sorted_rows(
            remove_repeated_passages(make_documents_df(spark, rows)), "doc_id", "text"
        )
        == rows
    )


def test_edge_case_documents_are_unchanged(spark):
    rows = [*EDGE_CASE_DOCUMENTS, (None, LONG_TEXT[:2000])]
    assert collect_sorted_rows(
        remove_repeated_passages(make_documents_df(spark, rows)), "doc_id", "text"
    ) == sort_rows(rows)
    assert apply_passage_dedup(make_documents_df(spark, [])).count() == 0


def test_dedup_edits_rows_in_single_udf_pass_and_drops_emptied_rows(spark):
    passage = generate_text(120, "passage")
    unique_text = generate_text(120, "own")
    docs_df = make_documents_df(
        spark,
        [
            (1, passage),
            (2, passage),
            (2, unique_text),
            (3, f"new {passage}"),
            (4, None),
            (5, " "),
        ],
    )
    deduped_df = apply_passage_dedup(docs_df)
    assert (
        deduped_df.columns == docs_df.columns
        and get_query_plan(deduped_df).count(") ArrowEvalPython") == 1
    )
    texts = dict(collect_sorted_rows(deduped_df, "doc_id", "text"))
    assert (
        texts.pop(3).startswith("new")
        and texts == {1: passage, 2: unique_text, 4: None, 5: " "}
        and deduped_df.count() == 5
    )


def test_removes_only_repeated_passages_from_sample(spark, sample_corpus):
    texts = collect_sorted_rows(
        queries.read_table(spark, sample_corpus, "documents"), "doc_id", "text"
    )
    seen_hashes, min_words = set(), 50 - EDGE_WORDS
    results = collect_sorted_rows(queries.repeated_passages(spark, sample_corpus))
    for (_, original), (_, deduped, _, spans) in zip(texts, results, strict=True):
        words = original.split()
        ngram_hashes = [
            hash(tuple(words[n : n + min_words]))
            for n in range(len(words) - min_words + 1)
        ]
        passage_hashes = [
            hash(tuple(words[n : n + 50])) for n in range(len(words) - 49)
        ]
        repeated_indices = {
            n + k
            for n, ngram_hash in enumerate(ngram_hashes)
            if ngram_hash in seen_hashes
            for k in range(min_words)
        }
        removed_indices = {
            n
            for start, end in spans
            for n in range(len(original[:start].split()), len(original[:end].split()))
        }
        assert removed_indices <= repeated_indices and len(deduped.split()) == len(
            words
        ) - len(removed_indices)
        assert removed_indices or not seen_hashes.intersection(passage_hashes)
        seen_hashes.update(ngram_hashes, passage_hashes)
