"""Cross-document passage deduplication using content-defined chunking.

A rolling gear hash is computed over the text, and a chunk ends at each word boundary whose hash is the minimum
in a window of ``CHUNK_WORDS`` boundaries. Chunk boundaries therefore depend only on local content: an insertion
affects only nearby boundaries, and copies of a passage are chunked the same way regardless of position.

Chunks are short to minimise the text left behind at a passage's edges. Short phrases repeat by chance in a large
corpus, so each chunk's digest also covers enough following chunks to be distinctive. The document with the
lowest id keeps the text covered by a digest, and it is removed from all others. Only digests are shuffled.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from ledgerhound.llm.hashing import mix64
from ledgerhound.llm.joins import broadcast_if_small
from ledgerhound.llm.workers import (
    make_arrow_udf,
    slice_by_bytes,
    select_id_and_text,
    map_batches,
    sanitize_text,
    to_utf8_bytes,
)
from ledgerhound.sources.scratch import materialize

CHUNK_WORDS = 8

_BATCH_BYTES = 4 << 20

# The 16-bit hash shifts by two bits per byte, so it depends only on the last eight bytes.
_GEAR_TABLE = mix64(np.arange(1, 257, dtype=np.uint64)).astype(np.uint16)
_GEAR_WINDOW_BYTES = 8

# Maximum number of words in a passage that can fall outside the chunk boundaries shared by all its copies.
EDGE_WORDS = _GEAR_WINDOW_BYTES // 2 + 2 * CHUNK_WORDS - 1

_DIGEST_SCHEMA = pa.schema(
    {
        "digest": pa.int64(),
        "check": pa.int32(),
        "doc_id": pa.int64(),
        "version": pa.int32(),
        "chunk": pa.int32(),
    }
)
_EDIT_TYPE = pa.struct(
    {
        "text": pa.string(),
        "spans": pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})),
    }
)


def remove_repeated_passages(docs: DataFrame, passage_words: int = 50) -> DataFrame:
    """Remove duplicate passages and return ``doc_id, text, removed_chars, removed_spans`` for every row.

    Spans are code point offsets into the original text. A passage of at least ``passage_words`` words is always
    removed, apart from a few words at its edges, if a document with a lower id contains a byte-identical copy.
    Nothing is removed unless at least ``passage_words - EDGE_WORDS`` consecutive words match. Duplicates within
    a document are kept, and rows with the same id count as one document. Null or empty texts and rows with a
    null id are returned unchanged. Other columns are ignored.
    """
    return _compute_edits(docs.select("doc_id", "text"), passage_words).select(
        "doc_id",
        F.coalesce("edit.text", "row.text").alias("text"),
        F.expr(
            "coalesce(aggregate(edit.spans, 0L, (sum, span) -> sum + span.end - span.start), 0) AS removed_chars"
        ),
        F.coalesce("edit.spans", F.array()).alias("removed_spans"),
    )


def apply_passage_dedup(docs: DataFrame, passage_words: int = 50) -> DataFrame:
    """Deduplicate like ``remove_repeated_passages``, keeping all columns and dropping rows that lose every word."""
    new_text = F.coalesce("edit.text", "row.text")
    edited_df = _compute_edits(docs, passage_words).select(
        F.col("row").withField("text", new_text).alias("row"), "edit"
    )
    # Filter with a generator to prevent predicate pushdown, which would evaluate the edit UDF twice.
    is_emptied = F.coalesce(~F.col("edit.text").rlike(r"\S"), F.lit(False))
    return edited_df.select(F.inline(F.when(~is_emptied, F.array("row"))))


def find_chunk_boundaries(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return chunk boundaries as word offsets and byte offsets. A chunk has at most ``CHUNK_WORDS`` words."""
    data = np.frombuffer(text, np.uint8)
    is_space = np.concatenate([[True], (data == 0x20) | (data - np.uint8(0x09) < 5)])
    word_starts = np.append(np.flatnonzero(is_space[:-1] & ~is_space[1:]), len(data))
    is_boundary = np.zeros(len(word_starts), bool)
    is_boundary[[0, -1]] = True
    if len(word_starts) - 2 >= CHUNK_WORDS:
        gear_hashes = _GEAR_TABLE.take(data)
        for shift in (1, 2, 4):
            gear_hashes[shift:] += gear_hashes[:-shift] << 2 * shift
        boundary_hashes = gear_hashes[word_starts[1:-1] - 1]
        minima = _rolling_extreme(np.minimum, boundary_hashes)
        padding = np.zeros(CHUNK_WORDS - 1, boundary_hashes.dtype)
        is_boundary[1:-1] = boundary_hashes == _rolling_extreme(
            np.maximum, np.concatenate([padding, minima, padding])
        )
    return np.flatnonzero(is_boundary), word_starts[is_boundary]


def _rolling_extreme(ufunc: np.ufunc, values: np.ndarray) -> np.ndarray:
    """Return the rolling minimum or maximum over windows of ``CHUNK_WORDS`` values."""
    window_size = 1
    while window_size < CHUNK_WORDS:
        shift = min(window_size, CHUNK_WORDS - window_size)
        values = ufunc(values[:-shift], values[shift:])
        window_size = window_size + shift
    return values


def _digest_byte_ranges(text: bytes, min_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte range of each chunk's digest. Trailing chunks with too few words left share one digest."""
    word_offsets, byte_offsets = find_chunk_boundaries(text)
    starts = np.flatnonzero(word_offsets + min_words <= word_offsets[-1])
    ends = np.searchsorted(word_offsets, word_offsets[starts] + min_words)
    if len(ends) and ends[-1] < len(word_offsets) - 1:
        starts = np.append(starts, starts[-1])
        ends = np.append(ends, len(word_offsets) - 1)
    return byte_offsets[starts], byte_offsets[ends]


def _compute_chunk_digests(batch: pa.RecordBatch, min_words: int) -> pa.RecordBatch:
    digests_per_text = []
    for text in to_utf8_bytes(batch["text"]):
        starts, ends = _digest_byte_ranges(text, min_words)
        digests_per_text.append(
            b"".join(
                [
                    xxh3_128_digest(text[a:b])
                    for a, b in zip(starts.tolist(), ends.tolist())
                ]
            )
        )
    digest_halves = np.frombuffer(b"".join(digests_per_text), np.int64).reshape(-1, 2)
    counts = np.array([len(digests) // 16 for digests in digests_per_text])
    doc_ids, versions = (
        np.repeat(batch[name].to_numpy(), counts) for name in ("doc_id", "version")
    )
    chunk_indices = np.arange(len(digest_halves)) - np.repeat(
        np.cumsum(counts) - counts, counts
    )

    # Resolve duplicates within the batch map-side to limit skew. They get a null check and are partitioned by
    # document id, so a very common passage sends only one document per batch to its shuffle partition.
    unique_digests, inverse = np.unique(digest_halves[:, 0], return_inverse=True)
    min_doc_ids = np.full(len(unique_digests), np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, inverse, doc_ids)
    is_duplicate = doc_ids > min_doc_ids[inverse]
    digest = np.where(is_duplicate, doc_ids, digest_halves[:, 0])
    check = pa.array(digest_halves[:, 1].astype(np.int32), mask=is_duplicate)
    return pa.record_batch(
        [digest, check, doc_ids, versions, chunk_indices.astype(np.int32)],
        schema=_DIGEST_SCHEMA,
    )


def _remove_chunks(text: bytes, chunk_indices: list[int], min_words: int) -> dict:
    starts, ends = (
        offsets[sorted(chunk_indices)]
        for offsets in _digest_byte_ranges(text, min_words)
    )
    gap_indices = np.flatnonzero(starts[1:] > ends[:-1])
    retained_parts = []
    spans = []
    byte_offset = 0
    char_offset = 0
    for start, end in zip(
        starts[np.append(0, gap_indices + 1)], ends[np.append(gap_indices, -1)]
    ):
        retained_parts.append(text[byte_offset:start].decode())
        span_start = char_offset + len(retained_parts[-1])
        byte_offset = end
        char_offset = span_start + len(text[start:end].decode())
        spans.append({"start": span_start, "end": char_offset})
    return {
        "text": "".join(retained_parts) + text[byte_offset:].decode(),
        "spans": spans,
    }


def _compute_edits(docs: DataFrame, passage_words: int) -> DataFrame:
    """Return ``doc_id``, the original ``row`` and its ``edit``, which is null if there is nothing to remove."""
    min_words = passage_words - EDGE_WORDS
    if min_words < 1:
        raise ValueError(
            f"passages need more than {EDGE_WORDS} words to be found for certain"
        )

    def compute_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from (
                _compute_chunk_digests(batch[part], min_words)
                for part in slice_by_bytes(batch["text"], _BATCH_BYTES)
            )

    def edit_texts(texts: pa.Array, duplicate_chunks: pa.Array) -> pa.Array:
        pairs = zip(
            to_utf8_bytes(texts), duplicate_chunks.to_numpy(zero_copy_only=False)
        )
        return pa.array(
            [
                text and _remove_chunks(text, chunks.tolist(), min_words)
                for text, chunks in pairs
            ],
            _EDIT_TYPE,
        )

    # The version is a text hash that distinguishes different texts with the same id.
    version = F.hash(sanitize_text()).alias("version")
    texts_df = select_id_and_text(docs).where("doc_id IS NOT NULL").select("*", version)
    duplicates_df = materialize(
        map_batches(texts_df, compute_digests, _DIGEST_SCHEMA)
        .withColumn(
            "owner", F.min("doc_id").over(Window.partitionBy("digest", "check"))
        )
        .where(F.col("check").isNull() | (F.col("doc_id") > F.col("owner")))
        .groupBy("doc_id", "version")
        .agg(F.collect_list("chunk").alias("chunks"))
    )
    keyed_df = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        version,
        F.struct("*").alias("row"),
    )
    joined_df = keyed_df.join(
        broadcast_if_small(duplicates_df, 4 * F.size("chunks")),
        ["doc_id", "version"],
        "left",
    )
    affected_text = F.when(F.col("chunks").isNotNull(), sanitize_text("row.text"))
    return joined_df.select(
        "doc_id",
        "row",
        make_arrow_udf(edit_texts, _EDIT_TYPE)(affected_text, "chunks").alias("edit"),
    )
