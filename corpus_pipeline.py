"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the directory containing the other tables.
All stages except the last preserve their input columns. The first stage drops text that is null or has no
letters, and the second drops duplicate rows. Rows with a null ID are never treated as duplicates, long texts
are not truncated, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerhound.llm.decontamination import drop_contaminated
from ledgerhound.llm.language import fit_language_model, filter_by_language
from ledgerhound.llm.minhash import drop_near_duplicates
from ledgerhound.llm.packing import split_into_pieces, pack_pieces
from ledgerhound.llm.passages import apply_passage_dedup
from ledgerhound.llm.queries import SEQUENCE_END_ID, SEQUENCE_TOKENS, read_table
from ledgerhound.llm.training import is_held_out
from ledgerhound.sources.scratch import materialize, temporary_scratch


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a language classifier on the ``lang`` labels and drop documents that clearly match no known language."""
    return filter_by_language(docs, fit_language_model(docs.where(~is_held_out())))


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents whose five-word shingles overlap by at least 80%, keeping the lowest ID."""
    return drop_near_duplicates(docs)


def deduplicate_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages of 50 or more words that appear in an earlier document, and update ``n_chars`` if present."""
    deduped_df = apply_passage_dedup(docs)
    if "n_chars" not in docs.columns:
        return deduped_df
    return deduped_df.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which benchmark matches cover at least 5% of the words."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2048-token sequences, returning one row per piece with its token IDs and position."""
    pieces_df = split_into_pieces(docs, SEQUENCE_TOKENS, SEQUENCE_END_ID)
    return pack_pieces(pieces_df, SEQUENCE_TOKENS).select(
        "doc_id",
        "piece",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("language_id", filter_languages),
    ("minhash_near_dedup", deduplicate_documents),
    ("substring_dedup", deduplicate_passages),
    ("benchmark_decontamination", decontaminate),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in the shared directory."""
    with temporary_scratch(spark) as persist_result:
        docs = read_table(spark, sf_dir, "documents")
        for _, stage in STAGES[:-1]:
            docs = materialize(stage(spark, docs, sf_dir))
        _, last_stage = STAGES[-1]
        return persist_result(last_stage(spark, docs, sf_dir))
