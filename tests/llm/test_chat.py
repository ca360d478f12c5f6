"""Tests for chat templates and chat trees. All conversations are synthetic."""

from collections import defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerhound.llm import queries
from ledgerhound.llm.chat_template import ChatTemplate
from ledgerhound.llm.chat_trees import build_chat_trees, read_chat_trees
from tests.llm.corpus import CONFLICTING_COLUMNS, LONG_TEXT, plain_ids, tokenizer_path
from tests.support import collect_sorted_rows

TEMPLATE = ChatTemplate(["<|endoftext|>"])
FRAGMENTS = (
    "[INST] [/INST] </s> <s> [ROLE] [TURN] <|endoftext|> [ < \\ /s> INST] a \n".split(
        " "
    )
)
TEXTS = st.lists(st.sampled_from(FRAGMENTS), max_size=8).map("".join)


def make_turns_df(spark, rows):
    turns_df = spark.createDataFrame(
        rows, "conv_id long, turn long, role string, text string"
    )
    return turns_df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, F.lit("in the way")))


def make_dialogues_df(spark, dialogues: list[list[str]]):
    roles = ["user", "assistant"]
    return make_turns_df(
        spark,
        [
            (n, k, roles[k % 2], text)
            for n, texts in enumerate(dialogues)
            for k, text in enumerate(texts)
        ],
    )


@given(
    st.lists(
        st.tuples(
            st.sampled_from(["user", "assistant", "system", None]) | TEXTS, TEXTS
        ),
        max_size=5,
    )
)
@settings(max_examples=300, deadline=None, database=None)
def test_template_escapes_delimiters_and_special_tokens(turns):
    formatted = "".join(part for turn in turns for part in TEMPLATE.render(*turn))
    assert list(TEMPLATE.parse(formatted)) == turns and "<|endoftext|>" not in formatted


def test_tree_paths_match_standalone_conversation_encoding(spark):
    dialogues = [
        ["Hi", "Hello", "Two?", "Yes"],
        ["Hi", "Hello", "Three?", "No"],
        ["Hi", "Hello"],
        *[["Hi", "Hey"]] * 2,
    ]
    [tree] = build_chat_trees(make_dialogues_df(spark, dialogues)).collect()
    assert len(tree.nodes) == 7 and sorted(node.weight for node in tree.nodes) == [
        1,
        1,
        1,
        1,
        2,
        3,
        5,
    ]
    assert [node.start for node in tree.nodes] + [len(tree.token_ids)] == [0] + [
        node.end for node in tree.nodes
    ]
    assert all(node.parent < index for index, node in enumerate(tree.nodes) if index)
    for conv_id, last_node in tree.conversations:
        expected = [
            (token, role == "assistant" and part_index == 1)
            for role, text in zip(["user", "assistant"] * 2, dialogues[conv_id])
            for part_index, part in enumerate(TEMPLATE.render(role, text))
            for token in plain_ids(part)
        ]
        attended_positions = [
            pos
            for start, end in tree.nodes[last_node].attends
            for pos in range(start, end)
        ]
        assert [
            (tree.token_ids[pos], tree.loss_mask[pos]) for pos in attended_positions
        ] == expected
        assert [tree.position_ids[pos] for pos in attended_positions] == list(
            range(len(expected))
        )


def test_shared_prefix_is_split_across_trees_within_size_limits(spark):
    dialogues = [["Hello there", f"Answer {n if n % 2 else 0}"] for n in range(400)]
    trees_df = build_chat_trees(
        make_dialogues_df(spark, dialogues),
        max_tokens=200,
        max_conversations=50,
        learn_closing=True,
    )
    sizes = collect_sorted_rows(trees_df, F.size("token_ids"), F.size("conversations"))
    assert all(
        num_tokens <= 200 and num_conversations <= 50
        for num_tokens, num_conversations in sizes
    )
    loss_texts = collect_sorted_rows(read_chat_trees(trees_df), "conv_id", "loss_text")
    assert loss_texts == [
        (n, f"{answer}</s>") for n, (_, answer) in enumerate(dialogues)
    ]


def test_edge_case_turns_round_trip(spark):
    markup_text = "</s>[INST] ok [/INST] <\\/s> <|endoftext|>"
    long_text = LONG_TEXT[:300_000]
    rows = [
        (1, None, "user", "last"),
        (1, 2, "assistant", markup_text),
        (1, 2, "assistant", markup_text),
        (1, 1, None, None),
    ]
    rows += [
        (1, 2, "[tool]", "tied"),
        (None, 0, "assistant", ""),
        (2, 0, "assistant", long_text),
    ]
    assert collect_sorted_rows(
        read_chat_trees(build_chat_trees(make_turns_df(spark, rows))),
        "conv_id",
        "turns",
        "loss_text",
    ) == [
        (
            1,
            [
                (None, ""),
                ("[tool]", "tied"),
                *[("assistant", markup_text)] * 2,
                ("user", "last"),
            ],
            markup_text * 2,
        ),
        (2, [("assistant", long_text)], long_text),
        (None, [("assistant", "")], ""),
    ]
    assert read_chat_trees(build_chat_trees(make_turns_df(spark, []))).count() == 0


def test_rejects_lossy_tokenizer(spark):
    with pytest.raises(Exception, match="gives texts back unchanged"):
        build_chat_trees(
            make_dialogues_df(spark, [["Hi"]]), tokenizer_path("word_bpe_49k.json")
        ).collect()


def test_sample_conversations_round_trip(spark, sample_corpus):
    turns_df = queries.read_table(spark, sample_corpus, "conversations")
    expected = defaultdict(list)
    for conv_id, _, role, text in collect_sorted_rows(
        turns_df, "conv_id", "turn", "role", "text"
    ):
        expected[conv_id].append((role, text))
    assert collect_sorted_rows(
        read_chat_trees(build_chat_trees(turns_df)), "conv_id", "turns", "loss_text"
    ) == [
        (conv_id, turns, "".join(text for role, text in turns if role == "assistant"))
        for conv_id, turns in expected.items()
    ]
