from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from ledgerhound.llm import encoding, queries
from ledgerhound.llm.token_counts import count_tokens
from ledgerhound.llm.workers import slice_by_bytes
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    plain_ids,
    generate_text,
    tokenizer_path,
)
from tests.support import sort_rows, get_query_plan, collect_sorted_rows

FRAGMENTS = [
    *" \n\t\r\x00\x1c\x85\xa0    　́aZ1.'é漢🙂Σ▁",
    " ",
    " ",
    "'s",
    " the",
    "<|endoftext|>",
]


@cache
def encoder_and_library(name: str):
    path = tokenizer_path(name)
    encoder = encoding.Encoder(Path(path).suffix, Path(path).read_bytes())
    if name.endswith(".model"):
        return encoder, SentencePieceProcessor(model_file=path).encode
    tokenizer = Tokenizer.from_file(path)
    return encoder, lambda text: tokenizer.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"]
)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join) | st.text(),
        max_size=8,
    )
)
@settings(max_examples=250, deadline=None, database=None)
def test_segmented_encoding_matches_reference_tokenizer(name, texts):
    encoder, reference_encode = encoder_and_library(name)
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    assert [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])] == [
        reference_encode(text) for text in texts
    ]
    assert (
        encoder.count(pa.array(texts, pa.string())).tolist()
        == np.diff(offsets).tolist()
    )


def test_encoding_is_correct_after_full_cache_resets(monkeypatch):
    monkeypatch.setattr(encoding._SegmentCache, "MOST_IDS", 50)
    encoder, reference_encode = encoder_and_library("byte_bpe_50k.json")
    for text in [generate_text(40, seed % 3) for seed in range(7)]:
        assert encoder.encode(pa.array([text]))[0].tolist() == reference_encode(text)


def test_batches_are_balanced_by_bytes():
    texts = pa.array(["x" * size for size in (9, 9, 9, 99, 0, 9)])
    assert list(slice_by_bytes(texts, 20)) == [slice(0, 2), slice(2, 4), slice(4, 6)]


def test_count_tokens_handles_edge_cases(spark):
    expected = [
        (
            doc_id,
            len((text or "").encode()),
            len(plain_ids(text)),
            len(plain_ids(text)) > 4,
        )
        for doc_id, text in EDGE_CASE_DOCUMENTS
    ]
    assert collect_sorted_rows(
        count_tokens(make_documents_df(spark, EDGE_CASE_DOCUMENTS), limit=4)
    ) == sort_rows(expected)
    assert count_tokens(make_documents_df(spark, []), limit=4).count() == 0


def test_counts_sample_corpus_tokens_without_shuffle(spark, sample_corpus):
    counts_df = queries.token_counts(spark, sample_corpus)
    documents = collect_sorted_rows(
        queries.read_table(spark, sample_corpus, "documents"), "doc_id", "text"
    )
    assert collect_sorted_rows(counts_df, "doc_id", "n_tokens") == [
        (doc_id, len(plain_ids(text))) for doc_id, text in documents
    ]
    assert "Exchange" not in get_query_plan(counts_df)


def test_text_is_not_split_next_to_sentencepiece_whitespace_marker():
    encoder, reference_encode = encoder_and_library("piece_bpe_32k.model")
    text = "\u2581 漢"
    assert encoder.encode(pa.array([text]))[0].tolist() == reference_encode(text)
