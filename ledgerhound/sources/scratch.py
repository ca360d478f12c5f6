"""Intermediate results, stored in the cluster's shared checkpoint folder to survive executor loss."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ledgerhound.session import run_in_parallel
from ledgerhound.sources.files import HadoopFileSystem

_temporary_folder: ContextVar[str | None] = ContextVar("temporary_folder", default=None)


def get_checkpoint_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may do without the setting."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if sc.master.split("[")[0] != "local":
        raise ValueError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="ledgerhound-"))
    return sc.getCheckpointDir()


def get_application_folder(spark: SparkSession) -> str:
    """Return this application's subfolder of the shared checkpoint folder."""
    return (
        f"{get_checkpoint_folder(spark)}/ledgerhound-{spark.sparkContext.applicationId}"
    )


def new_scratch_folder(spark: SparkSession) -> str:
    """Return a new, unique path under the shared checkpoint folder."""
    return f"{_temporary_folder.get() or get_application_folder(spark)}/{uuid4().hex}"


def materialize(
    rows: DataFrame, into: SparkSession | None = None, **write_options: str
) -> DataFrame:
    """Compute ``rows`` once, write the result as Parquet and read it back, optionally in another session.

    Like ``checkpoint()``, this truncates the lineage. The Parquet copy also supports column pruning and has
    accurate size statistics, whereas a checkpoint inherits an estimate that every join in a loop multiplies.
    """
    spark = into or rows.sparkSession
    return _materialize_to_parquet(
        spark, new_scratch_folder(spark), rows, **write_options
    )


def _materialize_to_parquet(
    spark: SparkSession, folder: str, rows: DataFrame, **write_options: str
) -> DataFrame:
    writer = rows.write.options(**write_options)
    writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", False).parquet(
        folder
    )
    return spark.read.schema(rows.schema).parquet(folder)


def materialize_counted(rows: DataFrame) -> tuple[DataFrame, int]:
    """Materialize ``rows`` and return the result with the row count observed during the write."""
    observation = Observation()
    materialized_df = materialize(rows.observe(observation, F.count("*").alias("rows")))
    return materialized_df, observation.get["rows"]


def materialize_all(*dfs: DataFrame) -> list[DataFrame]:
    """Materialize independent DataFrames in parallel."""
    return run_in_parallel(dfs[0].sparkSession, materialize, dfs)


@contextmanager
def temporary_scratch(
    spark: SparkSession,
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Write everything materialized inside the block to a temporary folder that is deleted on exit.

    Yields a function that materializes a single result outside that folder, so it survives the cleanup.
    """
    folder = new_scratch_folder(spark)
    persist_result = partial(_materialize_to_parquet, spark, new_scratch_folder(spark))
    token = _temporary_folder.set(folder)
    try:
        yield persist_result
    finally:
        _temporary_folder.reset(token)
        HadoopFileSystem(spark, folder).remove_folder(folder)
