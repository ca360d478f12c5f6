"""Pack conversations into prefix trees that store the tokens of shared leading turns only once.

Sorting conversations by their turns puts them in depth-first order. They are range-partitioned on that order
and built into trees in a streaming pass. This avoids skew: a prefix shared by a third of all conversations is
spread across many tasks, at the cost of one copy per tree.

Each tree is one training example, and its ``nodes`` are turns. A token attends causally to the tokens in its
node's ``attends`` intervals, and ``position_ids`` are numbered along those intervals, so the model sees each
conversation exactly as it would in isolation. A node's loss ``weight`` is the number of conversations sharing it.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerhound.llm.chat_template import ChatTemplate
from ledgerhound.llm.encoding import Encoder, BroadcastTokenizer
from ledgerhound.llm.workers import map_batches, sanitize_text

LOSS_ROLE = "assistant"

_BATCH_ROWS = 256
_ROUND_TRIP_PROBE = " Mixed  Case\t\né"

_INTERVAL_FIELDS = [("start", pa.int32()), ("end", pa.int32())]
_NODE_FIELDS = [
    *_INTERVAL_FIELDS,
    ("parent", pa.int32()),
    ("weight", pa.int32()),
    ("attends", pa.list_(pa.struct(_INTERVAL_FIELDS))),
]
_TREE_SCHEMA = pa.schema(
    [
        ("token_ids", pa.list_(pa.int32())),
        ("position_ids", pa.list_(pa.int32())),
        ("loss_mask", pa.list_(pa.bool_())),
        ("nodes", pa.list_(pa.struct(_NODE_FIELDS))),
        (
            "conversations",
            pa.list_(pa.struct([("conv_id", pa.int64()), ("last_node", pa.int32())])),
        ),
    ]
)
_CONVERSATION_SCHEMA = pa.schema(
    [
        ("conv_id", pa.int64()),
        ("turns", pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))),
        ("loss_text", pa.string()),
        ("formatted", pa.string()),
    ]
)


@dataclass(frozen=True)
class _Turn:
    role: str | None
    text: str
    ids: np.ndarray = field(compare=False)
    body: slice = field(compare=False)


class _Tree:
    """Prefix tree built from conversations in depth-first order, so new nodes attach only to the current path."""

    def __init__(self):
        self.size = 0
        self.conversations: list[tuple[int | None, int]] = []
        self._turns: list[_Turn] = []
        self._nodes: list[dict] = []
        self._path: list[int] = []

    def shared_turns(self, turns: list[_Turn]) -> int:
        mismatches = (
            depth
            for depth, (node, turn) in enumerate(zip(self._path, turns))
            if self._turns[node] != turn
        )
        return next(mismatches, min(len(self._path), len(turns)))

    def add(self, conv_id: int | None, turns: list[_Turn]) -> None:
        del self._path[self.shared_turns(turns) :]
        for turn in turns[len(self._path) :]:
            parent = self._path[-1] if self._path else None
            start, self.size = self.size, self.size + len(turn.ids)
            attends = list(self._nodes[parent]["attends"]) if self._path else []
            attends.append(
                (
                    attends.pop()[0] if attends and attends[-1][1] == start else start,
                    self.size,
                )
            )
            self._path.append(len(self._nodes))
            self._nodes.append(
                {
                    "start": start,
                    "end": self.size,
                    "parent": parent,
                    "weight": 0,
                    "attends": attends,
                }
            )
            self._turns.append(turn)
        for node in self._path:
            self._nodes[node]["weight"] += 1
        self.conversations.append((conv_id, self._path[-1]))

    def row(self, learn_closing: bool) -> tuple:
        position_ids = np.arange(self.size, dtype=np.int32)
        loss_mask = np.zeros(self.size, bool)
        for node, turn in zip(self._nodes, self._turns):
            node_slice = slice(node["start"], node["end"])
            position_ids[node_slice] -= node["end"] - sum(
                end - start for start, end in node["attends"]
            )
            loss_mask[node_slice][
                turn.body.start : None if learn_closing else turn.body.stop
            ] = (turn.role == LOSS_ROLE)
        ids = np.concatenate([turn.ids for turn in self._turns]).astype(np.int32)
        return ids, position_ids, loss_mask, self._nodes, self.conversations


def build_chat_trees(
    turns_df: DataFrame,
    tokenizer_path: str | None = None,
    max_tokens: int = 8192,
    max_conversations: int = 1024,
    learn_closing: bool = False,
) -> DataFrame:
    """Build prefix trees from rows of ``conv_id, turn, role, text``.

    Returns one row per tree with ``token_ids, position_ids, loss_mask, nodes, conversations``.

    A conversation starts a new tree if adding it would exceed ``max_tokens`` or ``max_conversations``. Oversized
    conversations are never truncated. The loss mask covers assistant text and, with ``learn_closing``, its closing
    marker. The tokenizer must round-trip text losslessly.

    Rows are ordered by ``turn`` (nulls last), then by role and text. Duplicate rows are kept as separate turns.
    Null text is treated as empty and null roles are preserved. Rows with a null ``conv_id`` form one conversation.
    Other columns are ignored.
    """
    tokenizer = BroadcastTokenizer(turns_df.sparkSession, tokenizer_path)

    def build_tree_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        tree = _Tree()
        for conv_id, encoded_turns in _encode_conversations(
            batches, tokenizer.encoder()
        ):
            prefix_length = tree.shared_turns(encoded_turns)
            new_tokens = sum(len(turn.ids) for turn in encoded_turns[prefix_length:])
            is_full = (new_tokens and tree.size + new_tokens > max_tokens) or len(
                tree.conversations
            ) >= max_conversations
            if tree.conversations and (is_full or not prefix_length):
                yield tree.row(learn_closing)
                tree = _Tree()
            tree.add(conv_id, encoded_turns)
        if tree.conversations:
            yield tree.row(learn_closing)

    role = F.col("role").cast("string").alias("role")
    turn = F.struct(
        F.isnull("turn").alias("last"), "turn", role, sanitize_text().alias("text")
    )
    conversations_df = (
        turns_df.groupBy(F.col("conv_id").cast("long").alias("conv_id"))
        .agg(F.sort_array(F.collect_list(turn)).alias("turns"))
        .withColumn("path", F.transform("turns", lambda x: F.xxhash64(x.role, x.text)))
    )
    sorted_df = (
        conversations_df.repartitionByRange("path", "conv_id")
        .sortWithinPartitions("path", "conv_id")
        .drop("path")
    )
    return map_batches(
        sorted_df,
        lambda batches: _to_record_batches(build_tree_rows(batches), _TREE_SCHEMA),
        _TREE_SCHEMA,
    )


def read_chat_trees(
    trees_df: DataFrame, tokenizer_path: str | None = None
) -> DataFrame:
    """Decode each conversation from the tokens that its last turn attends to.

    Returns one row per conversation with ``conv_id, turns, loss_text, formatted``.
    """
    tokenizer = BroadcastTokenizer(trees_df.sparkSession, tokenizer_path)

    def decode_conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        encoder = tokenizer.encoder()
        template = ChatTemplate(encoder.special_strings)
        for ids, mask, nodes, conversations in (
            row for batch in batches for row in zip(*batch.columns)
        ):
            ids, mask, nodes = (
                ids.values.to_numpy(),
                mask.values.to_numpy(zero_copy_only=False),
                nodes.as_py(),
            )
            for conv in conversations.as_py():
                indices = np.concatenate(
                    [
                        np.arange(*span.values())
                        for span in nodes[conv["last_node"]]["attends"]
                    ]
                )
                formatted = encoder.decode(ids[indices])
                loss_spans = np.flatnonzero(
                    np.diff(mask[indices], prepend=False, append=False)
                ).reshape(-1, 2)
                loss_text = "".join(
                    template.unescape(encoder.decode(ids[indices[a:b]]))
                    for a, b in loss_spans
                )
                yield conv["conv_id"], list(
                    template.parse(formatted)
                ), loss_text, formatted

    input_df = trees_df.select("token_ids", "loss_mask", "nodes", "conversations")
    return map_batches(
        input_df,
        lambda batches: _to_record_batches(
            decode_conversations(batches), _CONVERSATION_SCHEMA
        ),
        _CONVERSATION_SCHEMA,
    )


def _encode_conversations(
    batches: Iterator[pa.RecordBatch], encoder: Encoder
) -> Iterator[tuple[int | None, list[_Turn]]]:
    """Tokenize conversations, encoding markers and bodies separately so no token crosses a loss mask boundary."""
    if (
        encoder.decode(encoder.encode(pa.array([_ROUND_TRIP_PROBE] * 2))[0])
        != _ROUND_TRIP_PROBE * 2
    ):
        raise ValueError(
            "conversations need a tokenizer that gives texts back unchanged"
        )
    template = ChatTemplate(encoder.special_strings)
    for batch in batches:
        for row_offset in range(0, len(batch), _BATCH_ROWS):
            rows = batch[row_offset : row_offset + _BATCH_ROWS].to_pylist()
            raw_turns = [
                (turn["role"], turn["text"]) for row in rows for turn in row["turns"]
            ]
            ids, offsets = encoder.encode(
                pa.array(
                    [part for turn in raw_turns for part in template.render(*turn)]
                )
            )
            turn_offsets = zip(
                offsets[::3], offsets[1::3], offsets[2::3], offsets[3::3]
            )
            turns = [
                _Turn(*turn, ids[a:d], slice(b - a, c - a))
                for turn, (a, b, c, d) in zip(raw_turns, turn_offsets)
            ]
            for row, (start, stop) in zip(
                rows, pairwise(np.cumsum([0, *(len(row["turns"]) for row in rows)]))
            ):
                yield row["conv_id"], turns[start:stop]


def _to_record_batches(
    rows: Iterable[tuple], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    rows = iter(rows)
    while chunk := list(islice(rows, _BATCH_ROWS)):
        yield pa.record_batch(
            [
                pa.array(values, dtype)
                for values, dtype in zip(zip(*chunk), schema.types)
            ],
            schema=schema,
        )
