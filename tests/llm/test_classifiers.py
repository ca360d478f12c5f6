import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ledgerhound.llm import features, queries
from ledgerhound.llm.language import (
    fit_language_model,
    identify_languages,
    filter_by_language,
)
from ledgerhound.llm.toxicity import fit_toxicity_model, score_toxicity
from ledgerhound.llm.training import draw_stratified_sample, is_held_out
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    generate_text,
    words,
)
from tests.support import area_under_roc, sort_rows, get_query_plan, collect_sorted_rows

# Synthetic insults and languages for the tests.
INSULTS = ["grobblewit", "snarfhead"]
ALPHABETS = {"north": "abcdefghijkl", "south": "efghijklmnop", "east": "абвгдежз"}


def make_toxic_text(insult: str, seed: int) -> str:
    text_words = words(30, seed)
    text_words.insert(random.Random(seed).randrange(30), insult)
    return " ".join(text_words)


@pytest.fixture(scope="module")
def toxicity_model(spark):
    rows = [(generate_text(30, n), 0) for n in range(200)] + [
        (make_toxic_text(INSULTS[n % 2], n), 1) for n in range(200, 260)
    ]
    return fit_toxicity_model(
        spark.createDataFrame(
            [*rows, (None, 0), ("unlabelled", None)], "text string, toxic int"
        )
    )


@pytest.fixture(scope="module")
def language_model(spark):
    rows = [
        (generate_text(40, n, letters=letters), lang)
        for lang, letters in ALPHABETS.items()
        for n in range(150)
    ]
    return fit_language_model(
        spark.createDataFrame(
            [*rows, (None, "west"), ("abc", None)], "text string, lang string"
        )
    )


def test_ngram_counts_are_independent_of_block_size(monkeypatch):
    texts = ["", "a", "abab", generate_text(50, 1), "", "🙂é🙂é🙂"]
    baseline = features.ngram_counts(texts, (1, 3), 30)
    for text, start, stop in zip(texts, baseline.bounds, baseline.bounds[1:]):
        expected = Counter(
            text[n : n + size] for size in (1, 3) for n in range(len(text) - size + 1)
        )
        assert sorted(baseline.values[start:stop]) == sorted(expected.values())
    monkeypatch.setattr(features, "_BLOCK_CHARACTERS", 7)
    assert all(
        map(
            np.array_equal,
            vars(features.ngram_counts(texts, (1, 3), 30)).values(),
            vars(baseline).values(),
        )
    )


def test_stratified_sample_respects_limits_and_favours_rare_labels(spark):
    df = spark.range(5000).selectExpr(
        "repeat('x', 96) || lpad(id, 4, '0') AS text", "int(id < 20) AS kind"
    )
    sample = draw_stratified_sample(df, "kind", max_rows=400, max_bytes=20_000)
    assert (
        150 < len(sample.labels) <= 200
        and sum(sample.labels) > 15
        and sample.totals == {0: 4980, 1: 20}
    )
    assert (
        draw_stratified_sample(
            df.repartition(7), "kind", max_rows=400, max_bytes=20_000
        ).texts
        == sample.texts
    )


def test_unseen_misspellings_are_toxic(toxicity_model):
    misspellings = ["grobblewitt", "GROBBLEW1T!", "snarfhead5", "xsnarfhead"]
    toxic_texts = [
        make_toxic_text(word, 1000 + n) for n, word in enumerate(misspellings)
    ]
    assert (
        toxicity_model.score(pa.array(toxic_texts)).min() >= queries.TOXICITY_THRESHOLD
    )
    assert (
        toxicity_model.score(
            pa.array([generate_text(30, n) for n in range(2000, 2050)])
        ).max()
        < queries.TOXICITY_THRESHOLD
    )


def test_toxicity_scoring_handles_edge_cases(spark, toxicity_model):
    rows = collect_sorted_rows(
        score_toxicity(make_documents_df(spark, EDGE_CASE_DOCUMENTS), toxicity_model)
    )
    assert [row[:1] for row in rows] == sort_rows(
        row[:1] for row in EDGE_CASE_DOCUMENTS
    )
    assert all(0 <= score < 0.3 for _, score in rows) and dict(rows)[1] == dict(rows)[2]
    assert score_toxicity(make_documents_df(spark, []), toxicity_model).count() == 0


@pytest.mark.parametrize(
    "rows, toxic",
    [([], False), ([("kind words", 0)], False), ([("snarfhead", 1)], True)],
)
def test_toxicity_with_fewer_than_two_labels(spark, rows, toxic):
    model = fit_toxicity_model(spark.createDataFrame(rows, "text string, toxic int"))
    assert list(model.score(pa.array(["", "anything"])) >= 0.3) == [toxic, toxic]


def test_predicts_held_out_toxicity_without_label_leakage(
    spark, sample_corpus, tmp_path
):
    labels_df = queries.read_table(spark, sample_corpus, "labels")
    flipped_label = F.when(is_held_out(), 1 - F.col("toxic")).otherwise(F.col("toxic"))
    labels_df.withColumn("toxic", flipped_label).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    (tmp_path / "documents.parquet").symlink_to(f"{sample_corpus}/documents.parquet")
    rows = (
        queries.toxicity_scores(spark, str(tmp_path))
        .join(labels_df, "doc_id")
        .collect()
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2) for row in rows
    )
    held_out_rows = [row for row in rows if row.held_out]
    assert (
        area_under_roc(
            [row.score for row in held_out_rows],
            [row.toxic == 1 for row in held_out_rows],
        )
        > 0.9
    )
    assert np.mean([row.predicted == row.toxic for row in held_out_rows]) > 0.95


def test_language_probabilities_are_calibrated_on_short_texts(language_model):
    cases = [
        (generate_text(1, n, letters=letters), lang)
        for lang, letters in ALPHABETS.items()
        for n in range(500, 1000)
    ]
    predictions = language_model.predict(
        pa.array([text for text, _ in cases])
    ).to_pylist()
    accuracy = np.mean(
        [pred["lang_pred"] == lang for pred, (_, lang) in zip(predictions, cases)]
    )
    assert accuracy > 0.85 and np.mean(
        [pred["score"] for pred in predictions]
    ) == pytest.approx(accuracy, abs=0.04)


def test_l1_penalty_produces_sparse_weights(spark):
    rows = [
        (generate_text(40, n, letters=letters), lang)
        for lang, letters in ALPHABETS.items()
        for n in range(20)
    ]
    train_df = spark.createDataFrame(rows, "text string, lang string")
    dense_count, sparse_count = (
        len(fit_language_model(train_df, l1=penalty).weights.values)
        for penalty in (0, 1)
    )
    assert 0 < sparse_count < dense_count / 10


def test_language_identification_handles_edge_cases(spark, language_model):
    docs_df = make_documents_df(spark, EDGE_CASE_DOCUMENTS)
    rows = collect_sorted_rows(identify_languages(docs_df, language_model))
    assert [row for row in rows if row[1] == "und"] == [
        (n, "und", 0) for n in (1, 2, 3, 4, None)
    ]
    assert len(rows) == len(EDGE_CASE_DOCUMENTS) and all(
        0 <= score <= 1 for _, _, score in rows
    )
    assert identify_languages(make_documents_df(spark, []), language_model).count() == 0


def test_filters_by_language_in_single_udf_pass(spark, language_model):
    docs_df = make_documents_df(
        spark,
        enumerate(
            [
                *(
                    generate_text(20, 0, letters=letters)
                    for letters in ALPHABETS.values()
                ),
                "?",
            ]
        ),
    )
    filtered_df = filter_by_language(docs_df, language_model, wanted=["north", "east"])
    assert filtered_df.columns == docs_df.columns and collect_sorted_rows(
        filtered_df, "doc_id"
    ) == [(0,), (2,)]
    assert get_query_plan(filtered_df).count(") ArrowEvalPython") == 1


def test_empty_language_model_drops_only_texts_without_letters(spark):
    model = fit_language_model(spark.createDataFrame([], "text string, lang string"))
    docs_df = make_documents_df(spark, [(1, "a"), (2, "1")])
    assert collect_sorted_rows(identify_languages(docs_df, model)) == [
        (1, "und", 0),
        (2, "und", 0),
    ]
    assert collect_sorted_rows(filter_by_language(docs_df, model), "doc_id") == [(1,)]


def test_predicts_held_out_languages_without_label_leakage(
    spark, sample_corpus, tmp_path
):
    docs_df = queries.read_table(spark, sample_corpus, "documents")
    masked_lang = F.when(is_held_out(), "hidden").otherwise(F.col("lang"))
    docs_df.withColumn("lang", masked_lang).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    held_out_rows = (
        queries.document_languages(spark, str(tmp_path))
        .where("held_out")
        .join(docs_df, "doc_id")
        .collect()
    )
    assert np.mean([row.lang_pred == row.lang for row in held_out_rows]) > 0.98
