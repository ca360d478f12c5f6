import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from ledgerhound.sources.scratch import materialize
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    plain_ids,
    generate_text,
    unpack_token_ids,
)
from tests.support import collect_sorted_rows

QUESTION = generate_text(20, "question")
PASSAGE = generate_text(90, "passage")

PLANTED_DOCUMENTS = [
    (100, generate_text(200, 100)),
    (101, generate_text(200, 100) + " more"),
    (102, f"{generate_text(100, 102)} {PASSAGE}"),
    (103, f"{PASSAGE} {generate_text(100, 103)}"),
    (104, f"{generate_text(100, 104)} {QUESTION.upper().replace('É', 'é')}"),
]


@pytest.fixture
def corpus(spark, tmp_path):
    def write_corpus(rows) -> str:
        lang = F.when(F.col("doc_id") != 5, "xx")
        docs_df = make_documents_df(spark, rows).withColumns(
            {"lang": lang, "n_chars": F.length("text").cast("long")}
        )
        docs_df.write.parquet(str(tmp_path / "documents.parquet"))
        benchmark_df = spark.createDataFrame(
            [(1, QUESTION)], "item_id long, text string"
        )
        benchmark_df.write.parquet(str(tmp_path / "benchmark.parquet"))
        return str(tmp_path)

    return write_corpus


def test_each_stage_drops_only_expected_documents(spark, corpus):
    input_dir = corpus([*EDGE_CASE_DOCUMENTS, *PLANTED_DOCUMENTS])
    docs_df = input_df = spark.read.parquet(f"{input_dir}/documents.parquet")
    expected_ids = [doc_id for (doc_id,) in collect_sorted_rows(docs_df, "doc_id")]
    for (_, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, [[1, 2, 3, 4, None], [5, 101], [], [104]]
    ):
        docs_df = materialize(stage(spark, docs_df, input_dir))
        for doc_id in dropped_ids:
            expected_ids.remove(doc_id)
        assert docs_df.dtypes == input_df.dtypes and collect_sorted_rows(
            docs_df, "doc_id"
        ) == [(doc_id,) for doc_id in expected_ids]

    texts = dict(
        collect_sorted_rows(
            docs_df.where("n_chars = length(text) AND row = 'in the way'"),
            "doc_id",
            "text",
        )
    )
    assert (
        PASSAGE in texts[102]
        and PASSAGE[100:400] not in texts[103]
        and generate_text(100, 103) in texts[103]
    )
    pieces = corpus_pipeline.pack(spark, docs_df, input_dir).collect()
    assert {row.doc_id for row in pieces} == set(expected_ids)
    assert [unpack_token_ids(row.ids) for row in pieces if row.doc_id == 103] == [
        [*plain_ids(texts[103]), 0]
    ]


def test_pipeline_handles_empty_corpus(spark, corpus):
    assert corpus_pipeline.run(spark, corpus([])).count() == 0


def test_pipeline_packs_retained_documents(spark, corpus):
    assert collect_sorted_rows(
        corpus_pipeline.run(spark, corpus(PLANTED_DOCUMENTS)), "doc_id"
    ) == [(100,), (102,), (103,)]
