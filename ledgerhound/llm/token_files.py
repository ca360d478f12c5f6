"""Binary token files: one concatenated token id array per shard, with Elias-Fano encoded document boundaries.

    <folder>/shards/*.tokens    token ids | boundaries | doc ids | footer
    <folder>/manifest           Parquet, one row per shard with its global token offset

Token ids are little-endian and take two bytes if the vocabulary fits, otherwise four. They start at byte 0 so a
trainer can memory-map them. Doc ids are sorted and also Elias-Fano encoded. Only shards listed in the manifest
are valid: it is written last and excludes output from failed or duplicate task attempts.
"""

import struct
from bisect import bisect_left
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter
from urllib.parse import urlsplit
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerhound.llm import elias_fano
from ledgerhound.llm.encoding import BroadcastTokenizer, ids_to_binary_array
from ledgerhound.llm.workers import slice_by_bytes, select_id_and_text, map_batches
from ledgerhound.session import get_shuffle_partitions
from ledgerhound.sources.files import HadoopFileSystem

# Footer fields: byte sizes of the three sections, minimum doc id, bytes per token id, and magic bytes.
_FOOTER = struct.Struct("<QQQqB7s")
_MAGIC = b"EFTOKS1"

_READ_BATCH_TOKENS = 1 << 20

_SHARD_SCHEMA = pa.schema(
    [("file", pa.string()), ("n_docs", pa.int64()), ("n_tokens", pa.int64())]
)
_MANIFEST_SCHEMA = "file string, n_docs long, n_tokens long, start long"
_DOCUMENT_SCHEMA = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("start", pa.int64()),
        ("n_tokens", pa.int64()),
        ("ids", pa.binary()),
    ]
)


def write_token_files(
    docs: DataFrame,
    folder: str,
    end_id: int,
    tokenizer_path: str | None = None,
    shard_tokens: int = 1 << 27,
) -> None:
    """Write each text's token ids, followed by ``end_id``, to a new ``folder`` in ascending ``doc_id`` order.

    A shard is closed after the batch that takes it past ``shard_tokens``; documents are never split. A null or
    empty text is written as just ``end_id``. Rows with a null id come first. Rows with the same id are all written,
    sorted by text. Other columns are ignored, and empty input produces a manifest with no shards.
    """
    spark = docs.sparkSession
    fs = HadoopFileSystem(docs.sparkSession, folder)
    if fs.exists(folder):
        raise FileExistsError(f"{folder} exists already")
    folder, tokenizer = fs.qualified(folder), BroadcastTokenizer(spark, tokenizer_path)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = tokenizer.encoder()
        id_dtype = np.dtype(
            "<u2" if max(encoder.vocabulary_size - 1, end_id) < 1 << 16 else "<u4"
        )

        def encode_batches() -> Iterator[tuple[int, pa.Array, np.ndarray, np.ndarray]]:
            tokens_written = 0
            for batch in (
                input_batch[part]
                for input_batch in batches
                for part in slice_by_bytes(input_batch["text"])
            ):
                token_ids, offsets = encoder.encode(batch["text"], end_id)
                yield tokens_written // shard_tokens, batch["doc_id"], token_ids.astype(
                    id_dtype
                ), np.diff(offsets)
                tokens_written += len(token_ids)

        for shard_index, parts in groupby(encode_batches(), itemgetter(0)):
            filename = f"{TaskContext.get().partitionId():07d}-{shard_index:07d}-{uuid4().hex[:12]}.tokens"
            counts = _write_shard(
                f"{folder}/shards/{filename}", (part[1:] for part in parts), id_dtype
            )
            yield pa.record_batch(
                [[value] for value in (filename, *counts)], schema=_SHARD_SCHEMA
            )

    sorted_df = (
        select_id_and_text(docs)
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
    )
    start = F.sum("n_tokens").over(Window.orderBy("file")) - F.col("n_tokens")
    map_batches(sorted_df, write_partition, _SHARD_SCHEMA).withColumn(
        "start", start
    ).write.parquet(f"{folder}/manifest")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``doc_id, start, n_tokens, ids`` per document. ``ids`` holds little-endian unsigned 32-bit integers."""
    folder = HadoopFileSystem(spark, folder).qualified(folder)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            with TokenShard(f"{folder}/shards/{entry['file']}") as shard:
                start = 0
                while start < len(shard):
                    stop = bisect_left(
                        shard.boundaries,
                        shard.boundaries[start] + _READ_BATCH_TOKENS,
                        start + 1,
                        len(shard),
                    )
                    offsets = shard.boundaries.select(start, stop + 1).astype(np.int64)
                    token_ids = ids_to_binary_array(
                        shard.ids(start, stop), offsets - offsets[0]
                    )
                    columns = [
                        shard.doc_ids(start, stop),
                        entry["start"] + offsets[:-1],
                        np.diff(offsets),
                        token_ids,
                    ]
                    yield pa.record_batch(columns, schema=_DOCUMENT_SCHEMA)
                    start = stop

    manifest_df = spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{folder}/manifest")
    return map_batches(
        manifest_df.repartition(get_shuffle_partitions(spark)),
        read_partition,
        _DOCUMENT_SCHEMA,
    )


class TokenShard:
    """Random-access reader for one shard. Documents are indexed from 0 and can be read independently."""

    def __init__(self, location: str):
        fs, path = _resolve_filesystem(location)
        self._file = fs.open_input_file(path)
        footer_offset = self._file.size() - _FOOTER.size
        footer = (
            self._file.read_at(_FOOTER.size, footer_offset)
            if footer_offset >= 0
            else bytes(_FOOTER.size)
        )
        id_bytes, boundary_bytes, doc_id_bytes, self._lowest_id, id_width, magic = (
            _FOOTER.unpack(footer)
        )
        if magic != _MAGIC or id_bytes + boundary_bytes + doc_id_bytes != footer_offset:
            self._file.close()
            raise ValueError(f"{location} is not a whole token shard")
        self._id_type = np.dtype(f"<u{id_width}")
        self.boundaries = elias_fano.EliasFano(
            self._file.read_at(boundary_bytes, id_bytes)
        )
        self._doc_ids = elias_fano.EliasFano(
            self._file.read_at(doc_id_bytes, id_bytes + boundary_bytes)
        )

    def __enter__(self) -> "TokenShard":
        return self

    def __exit__(self, *_) -> None:
        self._file.close()

    def __len__(self) -> int:
        return len(self.boundaries) - 1

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids of the documents in the index range ``[start, stop)``."""
        start_byte, end_byte = (
            self.boundaries[index] * self._id_type.itemsize for index in (start, stop)
        )
        return np.frombuffer(
            self._file.read_at(end_byte - start_byte, start_byte), self._id_type
        )

    def doc_ids(self, start: int, stop: int) -> pa.Array:
        """Return the ``doc_id`` of each document in the index range ``[start, stop)``."""
        null_count = len(self) - len(self._doc_ids)
        values = np.zeros(stop - start, np.int64)
        has_id = np.arange(start, stop) >= null_count
        if stop > null_count:
            values[has_id] = self._doc_ids.select(
                max(start - null_count, 0), stop - null_count
            ).view(np.int64)
        return pa.array(values + self._lowest_id, mask=~has_id)


def _write_shard(
    location: str,
    batches: Iterator[tuple[pa.Array, np.ndarray, np.ndarray]],
    id_dtype: np.dtype,
) -> tuple[int, int]:
    """Stream batches of (doc ids, token ids, lengths) to a shard file and return its document and token counts."""
    fs, path = _resolve_filesystem(location)
    fs.create_dir(path.rpartition("/")[0])
    non_null_doc_ids, lengths = [], [[0]]
    with fs.open_output_stream(path, compression=None) as file:
        for batch_doc_ids, token_ids, batch_lengths in batches:
            file.write(token_ids.data)
            non_null_doc_ids.append(batch_doc_ids.drop_null().to_numpy().copy())
            lengths.append(batch_lengths)
        doc_ids = np.concatenate(non_null_doc_ids)
        offsets = np.cumsum(np.concatenate(lengths))
        min_doc_id = doc_ids[0] if len(doc_ids) else 0
        sections = elias_fano.encode(offsets), elias_fano.encode(
            (doc_ids - min_doc_id).view(np.uint64)
        )
        footer = _FOOTER.pack(
            offsets[-1] * id_dtype.itemsize,
            *map(len, sections),
            min_doc_id,
            id_dtype.itemsize,
            _MAGIC,
        )
        file.write(b"".join([*sections, footer]))
    return len(offsets) - 1, int(offsets[-1])


def _resolve_filesystem(location: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop-style URI to an Arrow filesystem and path."""
    scheme = urlsplit(location).scheme
    if scheme in ("", "file"):
        return LocalFileSystem(), location.removeprefix("file:")
    return FileSystem.from_uri(
        location.replace("s3a://", "s3://", 1) if scheme == "s3a" else location
    )
