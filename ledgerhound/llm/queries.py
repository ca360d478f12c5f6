"""Queries that run the operators with production settings, given a Spark session and a data directory.

The directory contains ``documents`` (doc_id, text, lang), ``labels`` (doc_id, toxic) and ``benchmark``
(item_id, text). Queries that can be expressed in SQL have a DuckDB reference implementation in ``sql/<name>.sql``.
"""

from importlib import resources

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerhound.llm.decontamination import find_contamination
from ledgerhound.llm.joins import broadcast_if_small
from ledgerhound.llm.language import fit_language_model, identify_languages
from ledgerhound.llm.minhash import MinHashConfig, find_near_duplicate_groups
from ledgerhound.llm.packing import split_into_pieces, pack_pieces
from ledgerhound.llm.passages import remove_repeated_passages
from ledgerhound.llm.token_counts import count_tokens
from ledgerhound.llm.token_files import read_token_files, write_token_files
from ledgerhound.llm.toxicity import fit_toxicity_model, score_toxicity
from ledgerhound.llm.training import is_held_out
from ledgerhound.sources.scratch import new_scratch_folder
from ledgerhound.sources.tables import Folder

TOXICITY_THRESHOLD = 0.3
TOKEN_LIMIT = 512
SEQUENCE_TOKENS = 2048
SEQUENCE_END_ID = 0
FILE_END_ID = 2


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from ``data_dir`` without enforcing a schema."""
    return spark.read.parquet(Folder(spark, data_dir).path(name))


def reference_sql(name: str) -> str:
    """Load the DuckDB reference SQL for the query ``name``."""
    return (resources.files(__package__) / "sql" / f"{name}.sql").read_text("utf-8")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a toxicity model on labelled documents outside the held-out fold, and score every document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    train_labels_df = (
        read_table(spark, data_dir, "labels")
        .select("doc_id", "toxic")
        .where(~is_held_out())
    )
    scores_df = score_toxicity(
        docs,
        fit_toxicity_model(docs.join(broadcast_if_small(train_labels_df), "doc_id")),
    )
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int")
    return scores_df.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 2048-token sequences and return the position of each piece."""
    pieces_df = split_into_pieces(
        read_table(spark, data_dir, "documents"), SEQUENCE_TOKENS, SEQUENCE_END_ID
    )
    return pack_pieces(
        pieces_df.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def token_file_index(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all documents to token files, read them back, and return each document's offset and checksum."""
    folder = output_dir or new_scratch_folder(spark)
    write_token_files(read_table(spark, data_dir, "documents"), folder, FILE_END_ID)
    return (
        read_token_files(spark, folder)
        .withColumn("ids_crc32", F.crc32("ids"))
        .drop("ids")
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes and tokens, and flag documents with more than 512 tokens."""
    return count_tokens(read_table(spark, data_dir, "documents"), TOKEN_LIMIT)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate passages of 50 or more words from all but the first document containing them."""
    return remove_repeated_passages(read_table(spark, data_dir, "documents"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose four-word shingles overlap by at least 80 percent."""
    return find_near_duplicate_groups(
        read_table(spark, data_dir, "documents"), MinHashConfig(shingle_words=4)
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's word 13-gram overlap with the benchmark and summarise the matching items."""
    contamination_df = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return contamination_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a classifier on documents outside the held-out fold, and predict every document's language."""
    docs = read_table(spark, data_dir, "documents")
    predictions_df = identify_languages(
        docs, fit_language_model(docs.where(~is_held_out()))
    )
    return predictions_df.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )
