"""Pack documents into fixed-capacity sequences using best-fit bin packing over a length histogram.

Based on Ding et al., "Fewer Truncations Improve Language Modeling", and Krell et al., "Efficient Sequence Packing
without Cross-contamination". The plan is built from the number of pieces of each length, so its size depends on
the capacity rather than the corpus. Pieces are then assigned to slots by joining on their rank within each length.
"""

from bisect import bisect_left, insort
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerhound.llm.encoding import BroadcastTokenizer, ids_to_binary_array
from ledgerhound.llm.workers import slice_by_bytes, select_id_and_text, map_batches
from ledgerhound.session import get_shuffle_partitions
from ledgerhound.sources.scratch import materialize

_PIECE_SCHEMA = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("piece", pa.int32()),
        ("start", pa.int64()),
        ("length", pa.int64()),
        ("ids", pa.binary()),
    ]
)


class SlotRange(NamedTuple):
    """Slots for pieces of one length with ranks from ``first_rank`` (inclusive) to ``stop_rank`` (exclusive).

    Each sequence from ``first_sequence`` onwards holds ``per_sequence`` of them, starting at ``first_offset``.
    """

    length: int
    first_rank: int
    stop_rank: int
    first_sequence: int
    per_sequence: int
    first_offset: int


def split_into_pieces(
    docs: DataFrame, capacity: int, end_id: int, tokenizer_path: str | None = None
) -> DataFrame:
    """Tokenize each text, append ``end_id`` and split the result into pieces of at most ``capacity`` tokens.

    Returns ``doc_id, piece, start, length, ids``, where ``ids`` holds little-endian unsigned 32-bit integers.
    A document is split only if it exceeds ``capacity``, and only its first piece may be shorter than that. A null
    or empty text yields just ``end_id``. Duplicate rows and rows with a null id are processed normally, and other
    columns are ignored.
    """
    if capacity < 1:
        raise ValueError("a sequence needs room for at least one token")
    tokenizer = BroadcastTokenizer(docs.sparkSession, tokenizer_path)

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in (
            source[row_slice]
            for source in batches
            for row_slice in slice_by_bytes(source["text"])
        ):
            ids, doc_offsets = tokenizer.encoder().encode(batch["text"], end_id)
            piece_counts = -(-np.diff(doc_offsets) // capacity)
            doc_idx = np.repeat(np.arange(len(piece_counts)), piece_counts)
            piece_idx = (
                np.arange(len(doc_idx))
                - (np.cumsum(piece_counts) - piece_counts)[doc_idx]
            )
            offsets = np.append(
                0,
                doc_offsets[doc_idx + 1]
                - (piece_counts[doc_idx] - 1 - piece_idx) * capacity,
            )
            columns = [
                piece_idx.astype(np.int32),
                offsets[:-1] - doc_offsets[doc_idx],
                np.diff(offsets),
                ids_to_binary_array(ids, offsets),
            ]
            yield pa.record_batch(
                [batch["doc_id"].take(doc_idx), *columns], schema=_PIECE_SCHEMA
            )

    return map_batches(select_id_and_text(docs), tokenize_and_split, _PIECE_SCHEMA)


def plan_best_fit(histogram: Mapping[int, int], capacity: int) -> list[SlotRange]:
    """Build a best-fit-decreasing packing plan, processing runs of equally filled sequences in bulk.

    Each step either fills a run or exhausts a length, so there are at most three runs per length.
    """
    if not all(length and 0 < length <= capacity for length in histogram):
        raise ValueError(f"every length has to be from 1 to {capacity}")
    # Each run is (free space, first sequence id, sequence count). The last run represents all unopened sequences.
    runs = [(capacity, 0, sum(histogram.values()))]
    plan = []
    for length, count in sorted(histogram.items(), reverse=True):
        rank = 0
        while rank < count:
            free_space, first_seq, num_seqs = runs.pop(bisect_left(runs, (length,)))
            per_seq = min(free_space // length, count - rank)
            num_used = min(num_seqs, (count - rank) // per_seq)
            plan.append(
                SlotRange(
                    length,
                    rank,
                    rank + num_used * per_seq,
                    first_seq,
                    per_seq,
                    capacity - free_space,
                )
            )
            rank += num_used * per_seq
            if free_space > per_seq * length:
                insort(runs, (free_space - per_seq * length, first_seq, num_used))
            if num_seqs > num_used:
                insort(runs, (free_space, first_seq + num_used, num_seqs - num_used))
    return plan


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` within that sequence, replacing any existing values.

    Reads ``doc_id``, ``piece`` and ``length``; other columns pass through a single shuffle. Sequence ids and
    offsets start at 0 and leave no gaps. Pieces of equal length are assigned to slots in hash order, which also
    mixes neighbouring documents. Duplicate rows each get their own slot.
    """
    spark = pieces.sparkSession
    pieces = pieces.drop("sequence_id", "offset")
    df = materialize(
        pieces.select(
            "length",
            F.xxhash64("doc_id", "piece").alias("draw"),
            F.struct("*").alias("row"),
        )
    )
    histogram = dict(df.groupBy("length").count().limit(capacity + 1).collect())
    plan = np.array(plan_best_fit(histogram, capacity), np.int64).reshape(
        -1, len(SlotRange._fields)
    )
    slots = spark.createDataFrame(pa.table(dict(zip(SlotRange._fields, plan.T))))
    candidates = _rank_within_length(df, histogram).join(F.broadcast(slots), "length")
    return candidates.where("first_rank <= rank AND rank < stop_rank").selectExpr(
        "row.*",
        "first_sequence + (rank - first_rank) DIV per_sequence AS sequence_id",
        "first_offset + (rank - first_rank) % per_sequence * length AS offset",
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Concatenate pieces into ``sequence_id, ids, doc_ids, lengths``, keeping boundaries for attention masking."""
    sorted_pieces = F.array_sort(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    )
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            F.aggregate(
                "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.length").alias("lengths"),
        )
    )


def _rank_within_length(df: DataFrame, histogram: Mapping[int, int]) -> DataFrame:
    """Add each row's ``rank`` within its length, salting frequent lengths to spread them across tasks.

    There is at most one salt bucket per length, plus four per shuffle partition, so both broadcast tables are small.
    """
    spark = df.sparkSession
    lengths, counts = np.array(list(histogram.items()), np.int64).reshape(-1, 2).T
    num_salts = -(-counts * 4 * get_shuffle_partitions(spark) // max(counts.sum(), 1))
    salted = df.join(
        F.broadcast(
            spark.createDataFrame(pa.table({"length": lengths, "shares": num_salts}))
        ),
        "length",
    )
    salted = salted.withColumn("share", F.pmod("draw", "shares"))
    preceding_rows = F.sum("count").over(
        Window.partitionBy("length").orderBy("share")
    ) - F.col("count")
    rank_offsets = (
        salted.groupBy("length", "share")
        .count()
        .select("length", "share", preceding_rows.alias("before"))
    )
    local_rank = (
        F.row_number().over(Window.partitionBy("length", "share").orderBy("draw")) - 1
    )
    return salted.join(F.broadcast(rank_offsets), ["length", "share"]).withColumn(
        "rank", F.col("before") + local_rank
    )
