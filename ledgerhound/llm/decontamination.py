"""Detect benchmark questions and answers in a corpus using an Aho-Corasick automaton, without a shuffle.

Texts are split into words (runs of digits, letters and non-ASCII characters), and ASCII letters are
lowercased. The automaton indexes the word n-grams of every benchmark item and scans each text in one pass.
Matches are mapped back to code point offsets in the original text.
"""

import re
import string
from collections import defaultdict
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerhound.llm.workers import (
    BATCH_BYTES,
    select_id_and_text,
    kept_between_tasks,
    map_texts,
    sanitize_text,
    to_utf8_bytes,
)

MOST_BENCHMARK_BYTES = 256 << 20

# An automaton uses about 50 bytes of memory per n-gram character.
AUTOMATON_CHARACTERS = 4_000_000

# With multiple shards, the automata are rebuilt for every batch. Larger batches amortize that cost.
_MULTI_SHARD_BATCH_BYTES = 32 << 20

_WORD_PATTERN = re.compile(r"[0-9A-Za-z\x80-\U0010FFFF]+")
_SEPARATORS = bytes(code for code in range(0x80) if not _WORD_PATTERN.match(chr(code)))
_NORMALIZATION_TABLE = bytes.maketrans(
    string.ascii_uppercase.encode() + _SEPARATORS,
    string.ascii_lowercase.encode() + b" " * len(_SEPARATORS),
)
_CONTAMINATION_TYPE = pa.struct(
    [
        ("n_words", pa.int64()),
        ("n_hit", pa.int64()),
        ("item_ids", pa.list_(pa.string())),
        ("spans", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
    ]
)

_BenchmarkItems = tuple[tuple[str | None, bytes], ...]


def find_contamination(
    docs: DataFrame, benchmark_df: DataFrame, window: int = 13, min_percent: int = 5
) -> DataFrame:
    """Return ``doc_id, n_words, n_hit, item_ids, spans, contaminated`` for every input row.

    ``benchmark_df`` has ``item_id`` and ``text`` columns; a question and its answer may be two rows with the same
    ID. Items are matched by n-grams of ``window`` words. A shorter item forms a single n-gram, and an item with no
    words is skipped. Every word covered by a matching n-gram is a hit. A text is contaminated if it has any hits
    and they make up at least ``min_percent`` percent of its words. ``item_ids`` is a sorted list of strings; items
    with a null ID produce hits but are not listed.

    Null or empty text has zero words. Duplicate rows and rows with a null ID are processed normally, an empty
    benchmark produces no hits, and other columns are ignored.
    """
    stats_df = select_id_and_text(docs).select(
        "doc_id", _contamination_column(benchmark_df, window).alias("found")
    )
    return stats_df.select(
        "doc_id",
        "found.*",
        _is_contaminated(F.col("found"), min_percent).alias("contaminated"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark_df: DataFrame, window: int = 13, min_percent: int = 5
) -> DataFrame:
    """Drop the rows that ``find_contamination`` would flag as contaminated, preserving all columns."""
    return docs.where(
        ~F.exists(
            F.array(_contamination_column(benchmark_df, window)),
            lambda x: _is_contaminated(x, min_percent),
        )
    )


def _is_contaminated(stats: Column, min_percent: int) -> Column:
    return (stats.n_hit > 0) & (100 * stats.n_hit >= min_percent * stats.n_words)


def _contamination_column(benchmark_df: DataFrame, window: int) -> Column:
    if window < 1:
        raise ValueError("a window needs at least one word")
    items = benchmark_df.select(
        F.col("item_id").cast("string").alias("item_id"), sanitize_text().alias("text")
    )
    (total_bytes,) = items.agg(
        F.sum(F.octet_length(F.concat_ws(" ", "item_id", "text")) + 16)
    ).first()
    if (total_bytes or 0) > MOST_BENCHMARK_BYTES:
        raise ValueError(
            f"the benchmark has {total_bytes} bytes; give it in parts of at most {MOST_BENCHMARK_BYTES}"
        )
    unique_items = dict.fromkeys(
        (item_id, text.encode()) for item_id, text in items.collect()
    )
    shards = list(_shard_benchmark(tuple(unique_items), window))
    broadcast_shards = benchmark_df.sparkSession.sparkContext.broadcast(shards)
    batch_bytes = BATCH_BYTES if len(shards) == 1 else _MULTI_SHARD_BATCH_BYTES
    return map_texts(
        "text",
        lambda texts: _scan_texts(texts, broadcast_shards.value, window),
        _CONTAMINATION_TYPE,
        batch_bytes,
    )


def _shard_benchmark(items: _BenchmarkItems, window: int) -> Iterator[_BenchmarkItems]:
    """Split items into shards as needed to limit automaton size. Each batch is scanned once per shard."""
    start = num_chars = 0
    for index, (_, text) in enumerate(items):
        if num_chars and num_chars + window * len(text) > AUTOMATON_CHARACTERS:
            yield items[start:index]
            start, num_chars = index, 0
        num_chars += window * len(text)
    yield items[start:]


def _join_padded_words(words: list[bytes]) -> str:
    """Join and pad words with spaces so matches align with word boundaries. Each byte decodes to one character."""
    return b" ".join([b"", *words, b""]).decode("latin-1")


@kept_between_tasks
def _build_automaton(items: _BenchmarkItems, window: int) -> ahocorasick.Automaton:
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        words = text.translate(_NORMALIZATION_TABLE).split()
        ngram_size = min(window, len(words))
        for start in range(len(words) - ngram_size + 1 if words else 0):
            item_ids_by_ngram[
                _join_padded_words(words[start : start + ngram_size]), ngram_size
            ].add(item_id)
    automaton = ahocorasick.Automaton()
    for (pattern, ngram_size), item_ids in item_ids_by_ngram.items():
        automaton.add_word(pattern, (ngram_size, frozenset(item_ids - {None})))
    automaton.make_automaton()
    return automaton


def _scan_texts(
    texts: pa.Array, shards: list[_BenchmarkItems], window: int
) -> pa.Array:
    raw_texts = to_utf8_bytes(texts)
    normalized_texts = [
        _join_padded_words(text.translate(_NORMALIZATION_TABLE).split())
        for text in raw_texts
    ]
    matches = [[] for _ in normalized_texts]
    for shard in shards:
        if automaton := _build_automaton(shard, window):
            for text_matches, text in zip(matches, normalized_texts):
                text_matches += automaton.iter(text)
    return pa.array(
        map(_summarize_matches, raw_texts, normalized_texts, matches),
        _CONTAMINATION_TYPE,
    )


def _summarize_matches(
    text: bytes, normal: str, matches: list[tuple[int, tuple[int, frozenset]]]
) -> tuple:
    n_words = normal.count(" ") - 1
    if not matches:
        return n_words, 0, [], []
    space_offsets = np.flatnonzero(
        np.frombuffer(normal.encode("latin-1"), np.uint8) == 0x20
    )
    stops = np.searchsorted(space_offsets, [end for end, _ in matches])
    starts = stops - [ngram_size for _, (ngram_size, _) in matches]
    hit_mask = (
        np.cumsum(
            np.bincount(starts, minlength=n_words + 1)
            - np.bincount(stops, minlength=n_words + 1)
        )
        > 0
    )
    hit_ranges = np.flatnonzero(np.diff(hit_mask, prepend=False)).reshape(-1, 2)
    word_spans = [word.span() for word in _WORD_PATTERN.finditer(text.decode())]
    item_ids = frozenset().union(*{matched_ids for _, (_, matched_ids) in matches})
    return (
        n_words,
        int(hit_mask.sum()),
        sorted(item_ids),
        [(word_spans[start][0], word_spans[stop - 1][1]) for start, stop in hit_ranges],
    )
