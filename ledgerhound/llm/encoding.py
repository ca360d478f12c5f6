"""Batch encoding with a pretrained tokenizer: ``tokenizers`` for a .json file, ``sentencepiece`` for a .model.

These tokenizers never merge across a single space between two non-whitespace characters. Texts are split at
those boundaries, so batch size in bytes is independent of text length, and only segments missing from the
worker's cache are tokenized. The token ids exactly match encoding the whole text without adding special tokens.
"""

import os
from collections.abc import Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from ledgerhound.llm.hashing import combine_hashes
from ledgerhound.llm.workers import (
    BATCH_BYTES,
    slice_by_bytes,
    flat_bytes,
    kept_between_tasks,
)

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# In a DataFrame, a sequence of token ids is stored as one binary value with this element type.
ID_TYPE = np.dtype("<u4")

# Segmentation is disabled for any tokenizer that encodes this text differently when it is split.
_PROBE_TEXT = (
    "It's one of the  12 345 tests, e.g. in New York.\nÉté 漢字 (a) \n b\n\nc - d"
)


def find_safe_boundaries(data: np.ndarray, separators: bytes) -> np.ndarray:
    """Return a mask over UTF-8 ``data`` and its end offset, true at ``separators`` between non-space characters."""
    # Non-ASCII whitespace is two bytes starting with C2, or three starting with E1 9A, E2 80, E2 81 or E3 80.
    # SentencePiece also treats U+2581, which starts with E2 96, as a space.
    is_space = np.concatenate([data <= 0x20, np.ones(2, bool)])
    two_byte_idx = np.flatnonzero(data == 0xC2)
    three_byte_idx = np.flatnonzero(data - np.uint8(0xE1) < 3)
    three_byte_idx = three_byte_idx[
        np.isin(data[three_byte_idx + 1], (0x80, 0x81, 0x96, 0x9A))
    ]
    is_space[
        np.concatenate(
            [two_byte_idx, two_byte_idx + 1, three_byte_idx, three_byte_idx + 2]
        )
    ] = True
    is_boundary = np.zeros(len(data) + 1, bool)
    for separator in separators:
        is_boundary[:-1] |= data == separator
    is_boundary[0] = False
    is_boundary[1:] &= ~(is_space[:-2] | is_space[2:])
    return is_boundary


def _to_string_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )


def _flatten_token_ids(id_lists: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    return np.fromiter(chain.from_iterable(id_lists), ID_TYPE), np.cumsum(
        [len(ids) for ids in id_lists]
    )


class _JsonTokenizer:
    drops_separator = False

    def __init__(self, definition: bytes):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = tokenizer = Tokenizer.from_buffer(definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        added_tokens = tokenizer.get_added_tokens_decoder()
        self.size = tokenizer.get_vocab_size()
        self.special_strings = [token.content for token in added_tokens.values()]
        spans_spaces = any(
            t.lstrip or t.rstrip or t.content.split() != [t.content]
            for t in added_tokens.values()
        )
        self.separators = b"" if spans_spaces else b" \n"

        self._token_bytes = None
        splitter = tokenizer.pre_tokenizer
        if isinstance(splitter, ByteLevel) and not (
            spans_spaces or splitter.add_prefix_space or tokenizer.normalizer
        ):
            self._token_bytes = np.array(
                [len(tokenizer.id_to_token(token_id)) for token_id in range(self.size)]
            )
            self._token_bytes[list(added_tokens)] = [
                len(text.encode()) for text in self.special_strings
            ]

    def encode_whole(self, texts: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]

    def encode(self, segments: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and the end offset of each segment."""
        if self._token_bytes is None:
            return _flatten_token_ids(self.encode_whole(segments.to_pylist()))
        # Per-input overhead costs as much as encoding a word. Byte-level tokens have known byte lengths, so
        # segments can be concatenated and their offsets recovered afterwards.
        data, offsets = flat_bytes(segments)
        split_mask = ~find_safe_boundaries(data, self.separators)[offsets]
        split_mask[::256] = True
        ids, _ = _flatten_token_ids(
            self.encode_whole(_to_string_array(data, offsets[split_mask]).to_pylist())
        )
        return ids, np.searchsorted(
            np.cumsum(self._token_bytes[ids]), offsets[1:], side="right"
        )

    def decode(self, ids: list[int]) -> str:
        return self._tokenizer.decode(ids, skip_special_tokens=False)


class _SentencePieceTokenizer:
    # The model prepends a space to every input, which replaces the separator dropped at a boundary.
    drops_separator = True
    separators = b" "
    special_strings = ()

    def __init__(self, definition: bytes):
        self._processor = SentencePieceProcessor(model_proto=definition)
        self.size = self._processor.vocab_size()

    def encode_whole(self, texts: list[str]) -> list[list[int]]:
        return self._processor.encode(texts, num_threads=1)

    def encode(self, segments: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        return _flatten_token_ids(self.encode_whole(segments.to_pylist()))

    def decode(self, ids: list[int]) -> str:
        return self._processor.decode(ids)


class _SegmentCache:
    """Token id cache for recent segments. Entry ``n`` is ``ids[bounds[n] : bounds[n + 1]]``; entry 0 is empty.

    Segments of up to 16 bytes are indexed in a hash table that stores the full key, so there are no false hits.
    """

    SLOT_BITS = 21
    MOST_IDS = 8_000_000
    _MASKS = np.array([(1 << 8 * size) - 1 for size in range(9)], np.uint64)
    _SLOT = np.dtype([("head", "u8"), ("tail", "u8"), ("size", "i4"), ("entry", "i4")])

    def __init__(self, tokenizer: _JsonTokenizer | _SentencePieceTokenizer):
        self._tokenizer = tokenizer
        self._slots = np.zeros(1 << self.SLOT_BITS, self._SLOT)
        self.ids = np.empty(0, ID_TYPE)
        self.bounds = np.zeros(2, np.int64)

    def entries(self, segments: pa.Array) -> np.ndarray:
        """Return the cache entry index of each segment, encoding all cache misses in one batch."""
        data, offsets = flat_bytes(segments)
        starts, sizes = offsets[:-1], np.diff(offsets)
        uint64_view = np.ndarray(
            len(data) + 9, "<u8", np.pad(data, (0, 16)), strides=(1,)
        )
        heads = uint64_view[starts] & self._MASKS.take(sizes, mode="clip")
        tails = uint64_view[starts + 8] & self._MASKS.take(sizes - 8, mode="clip")
        slot_indices = (
            combine_hashes([heads, tails]) >> np.uint64(64 - self.SLOT_BITS)
        ).view(np.int64)
        slots = self._slots.take(slot_indices)
        misses = np.flatnonzero(
            (slots["head"] != heads)
            | (slots["tail"] != tails)
            | (slots["size"] != sizes)
        )
        if len(misses):
            dict_encoded = segments.take(misses).dictionary_encode()
            ids, end_offsets = self._tokenizer.encode(dict_encoded.dictionary)
            slots["head"], slots["tail"], slots["size"] = heads, tails, sizes
            slots["entry"][misses] = (
                len(self.bounds) - 1 + dict_encoded.indices.to_numpy()
            )
            self._append(ids, end_offsets)
            cacheable = misses[sizes[misses] <= 16]
            self._slots[slot_indices[cacheable]] = slots[cacheable]
        return slots["entry"].astype(np.int64)

    def _append(self, ids: np.ndarray, end_offsets: np.ndarray) -> None:
        for buffer, values in (
            (self.bounds, len(self.ids) + end_offsets),
            (self.ids, ids),
        ):
            size = len(buffer)
            buffer.resize(size + len(values), refcheck=False)
            buffer[size:] = values

    def lengths(self, entries: np.ndarray) -> np.ndarray:
        return self.bounds[entries + 1] - self.bounds[entries]

    def joined(self, entries: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        shifts = self.bounds[entries] - (np.cumsum(lengths) - lengths)
        return self.ids[np.repeat(shifts, lengths) + np.arange(lengths.sum())]


class Encoder:
    """Converts Arrow arrays of non-null texts to token counts or token ids."""

    def __init__(self, suffix: str, definition: bytes):
        self._tokenizer = tokenizer = {
            ".json": _JsonTokenizer,
            ".model": _SentencePieceTokenizer,
        }[suffix](definition)
        self._cache = _SegmentCache(tokenizer)
        self.vocabulary_size: int = tokenizer.size
        self.special_strings = tuple(tokenizer.special_strings)
        if (
            self.encode(pa.array([_PROBE_TEXT]))[0].tolist()
            != tokenizer.encode_whole([_PROBE_TEXT])[0]
        ):
            tokenizer.separators, self._cache = b"", _SegmentCache(tokenizer)

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the token count of each text without assembling its token ids."""
        segments, segment_offsets = self._split(texts)
        lengths = [self._cache.lengths(entries) for entries in self._entries(segments)]
        return np.diff(np.cumsum(np.concatenate([[0], *lengths]))[segment_offsets])

    def encode(
        self, texts: pa.Array, end_id: int | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and per-text offsets, appending ``end_id`` to each text if given."""
        segments, segment_offsets = self._split(texts)
        id_chunks, lengths = [np.empty(0, ID_TYPE)], [[0]]
        for entries in self._entries(segments):
            lengths.append(self._cache.lengths(entries))
            id_chunks.append(self._cache.joined(entries, lengths[-1]))
        ids = np.concatenate(id_chunks)
        offsets = np.cumsum(np.concatenate(lengths))[segment_offsets]
        if end_id is None:
            return ids, offsets
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))

    def decode(self, ids: np.ndarray) -> str:
        """Decode token ``ids`` to text."""
        return self._tokenizer.decode(ids.tolist())

    def _split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split texts at safe boundaries and return the segment array with per-text offsets into it."""
        data, offsets = flat_bytes(texts)
        is_boundary = find_safe_boundaries(data, self._tokenizer.separators)
        is_boundary[offsets] = is_boundary[offsets - 1] = False
        splits = np.flatnonzero(is_boundary)
        prior_splits = np.searchsorted(splits, offsets)
        if self._tokenizer.drops_separator:
            data = np.delete(data, splits)
            offsets = offsets - prior_splits
            splits = splits - np.arange(len(splits))
        return _to_string_array(
            data, np.insert(splits, prior_splits, offsets)
        ), prior_splits + np.arange(len(offsets))

    def _entries(self, segments: pa.Array) -> Iterator[np.ndarray]:
        for batch in slice_by_bytes(segments, 2 * BATCH_BYTES):
            if len(self._cache.ids) > _SegmentCache.MOST_IDS:
                self._cache = _SegmentCache(self._tokenizer)
            yield self._cache.entries(segments[batch])


@kept_between_tasks
def _get_encoder(suffix: str, definition: bytes) -> Encoder:
    return Encoder(suffix, definition)


class BroadcastTokenizer:
    """Broadcasts a tokenizer file (a few megabytes) so that executors don't need a local copy.

    ``path`` defaults to ``DEFAULT_TOKENIZER`` in the directory set by the TOKENIZER_DIR environment variable.
    """

    def __init__(self, spark: SparkSession, path: str | None = None):
        file = (
            Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
        )
        if file.suffix not in (".json", ".model"):
            raise ValueError(f"{file} is neither a .json nor a .model file")
        self._suffix = file.suffix
        self._definition = spark.sparkContext.broadcast(file.read_bytes())

    def encoder(self) -> Encoder:
        """Return the current process's encoder, which is cached across tasks."""
        return _get_encoder(self._suffix, self._definition.value)


def ids_to_binary_array(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return a binary array with one value for each slice of ``ids`` between consecutive ``offsets``."""
    byte_offsets = pa.py_buffer(offsets.astype(np.int64) * ID_TYPE.itemsize)
    data = pa.py_buffer(np.ascontiguousarray(ids, ID_TYPE))
    return pa.Array.from_buffers(
        pa.large_binary(), len(offsets) - 1, [None, byte_offsets, data]
    ).cast(pa.binary())
