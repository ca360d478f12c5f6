import pytest

from ledgerhound.llm import decontamination, queries
from ledgerhound.llm.decontamination import drop_contaminated, find_contamination
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    assert_matches_sql,
    make_documents_df,
    generate_text,
)
from tests.support import sort_rows, get_query_plan, collect_sorted_rows

# Synthetic benchmark questions and answers.
QUESTION = (
    "What is the boiling point of água at sea level, in degrees on the usual scale?"
)
BENCHMARK_ITEMS = [
    (10, QUESTION),
    (10, "One hundred"),
    (9, "one HUNDRED!"),
    (None, "no id"),
    (3, None),
    (4, "?!"),
]


@pytest.fixture
def benchmark(spark):
    return spark.createDataFrame(BENCHMARK_ITEMS, "item_id long, text string")


@pytest.mark.parametrize(
    "automaton_characters", [decontamination.AUTOMATON_CHARACTERS, 1]
)
def test_match_spans_use_original_text_offsets(
    spark, benchmark, monkeypatch, automaton_characters
):
    monkeypatch.setattr(decontamination, "AUTOMATON_CHARACTERS", automaton_characters)
    excerpt = "IS  the boiling-point of água at sea level in degrees on\nthe usual"
    texts = [
        f"🙂 é: {excerpt} (One, hundred)",
        QUESTION[:55],
        "someone hundredfold",
        "No id",
    ]
    texts.append(QUESTION.replace("á", "Á"))
    assert collect_sorted_rows(
        find_contamination(make_documents_df(spark, enumerate(texts)), benchmark)
    ) == [
        (0, 18, 16, ["10", "9"], [(5, len(texts[0]) - 1)], True),
        (1, 12, 0, [], [], False),
        (2, 2, 0, [], [], False),
        (3, 2, 2, [], [(0, 5)], True),
        (4, 16, 0, [], [], False),
    ]


def test_drops_documents_at_five_percent_word_overlap(spark, benchmark):
    docs_df = make_documents_df(
        spark,
        [
            (1, f"one hundred {generate_text(38, 1)}"),
            (2, f"one hundred {generate_text(39, 2)}"),
            (3, None),
        ],
    )
    clean_df = drop_contaminated(docs_df, benchmark)
    assert clean_df.columns == docs_df.columns and collect_sorted_rows(
        clean_df, "doc_id"
    ) == [(2,), (3,)]
    assert get_query_plan(clean_df).count(
        ") ArrowEvalPython"
    ) == 1 and "Exchange" not in get_query_plan(clean_df)


def test_handles_edge_cases_and_empty_tables(spark, benchmark):
    rows = collect_sorted_rows(
        find_contamination(make_documents_df(spark, EDGE_CASE_DOCUMENTS), benchmark),
        "doc_id",
        "n_words",
        "n_hit",
    )
    assert len(rows) == len(EDGE_CASE_DOCUMENTS) and {
        (1, 0, 0),
        (2, 0, 0),
        (4, 2, 0),
        (2**63 - 1, 400_000, 0),
    } < set(rows)
    clean_df = drop_contaminated(
        make_documents_df(spark, EDGE_CASE_DOCUMENTS), benchmark.limit(0)
    )
    assert collect_sorted_rows(clean_df, "doc_id", "text") == sort_rows(
        EDGE_CASE_DOCUMENTS
    )
    assert find_contamination(make_documents_df(spark, []), benchmark).count() == 0


def test_rejects_benchmark_too_large_to_broadcast(spark, benchmark, monkeypatch):
    monkeypatch.setattr(decontamination, "MOST_BENCHMARK_BYTES", 100)
    with pytest.raises(ValueError):
        find_contamination(make_documents_df(spark, []), benchmark)


def test_sample_matches_reference_sql(spark, sample_corpus):
    assert_matches_sql(
        queries.benchmark_contamination(spark, sample_corpus),
        "benchmark_contamination",
        sample_corpus,
    )
