"""Utilities for running NumPy and Arrow code on size-limited batches inside Spark tasks."""

from collections.abc import Callable, Iterator
from functools import wraps
from importlib import resources
from io import BytesIO
from itertools import pairwise
from threading import Lock
from typing import Any, TypeVar
from weakref import WeakSet
from zipfile import ZipFile

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type

from ledgerhound.sources.files import HadoopFileSystem
from ledgerhound.sources.scratch import get_application_folder

T = TypeVar("T")

BATCH_BYTES = 1 << 20

# By default Spark sends Python 10,000 rows per batch, which is tens of megabytes for text. The JVM holds two
# off-heap copies of each batch, and the Python worker holds a third.
TRANSFER_BYTES = 4 << 20
TRANSFER_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

_PACKAGE_NAME = __package__.partition(".")[0]
_shipped_contexts: WeakSet[SparkContext] = WeakSet()
_ship_lock = Lock()
_worker_cache: dict[tuple, Any] = {}


def ship_library(spark: SparkSession) -> None:
    """Make the library importable on executors that don't have it installed, once per application."""
    with _ship_lock:
        if spark.sparkContext not in _shipped_contexts:
            path = f"{get_application_folder(spark)}/{_PACKAGE_NAME}-modules.zip"
            fs = HadoopFileSystem(spark, path)
            fs.create(path, _zip_modules())
            spark.sparkContext.addPyFile(fs.qualified(path))
            _shipped_contexts.add(spark.sparkContext)


def _prepare_session(spark: SparkSession) -> None:
    """Ship the library and, unless the user has set a limit, cap Arrow batches at ``TRANSFER_BYTES``.

    Spark reads the limit when a query runs, not when it is built, so it has to stay set in the session.
    """
    ship_library(spark)
    if spark.conf.get(TRANSFER_BYTES_CONF, None) is None:
        spark.conf.set(TRANSFER_BYTES_CONF, TRANSFER_BYTES)


def _zip_modules() -> bytes:
    buffer = BytesIO()
    pending = [(_PACKAGE_NAME, resources.files(_PACKAGE_NAME))]
    with ZipFile(buffer, "w") as archive:
        while pending:
            name, entry = pending.pop()
            if entry.is_dir():
                pending += [
                    (f"{name}/{child.name}", child) for child in entry.iterdir()
                ]
            elif name.endswith(".py"):
                archive.writestr(name, entry.read_bytes())
    return buffer.getvalue()


def kept_between_tasks(build: Callable[..., T]) -> Callable[..., T]:
    """Cache a large result across a worker's tasks. Decorated functions share one cache slot to bound memory use."""

    @wraps(build)
    def wrapper(*args) -> T:
        key = (build, *args)
        if key not in _worker_cache:
            _worker_cache.clear()
            _release_memory()
            _worker_cache[key] = build(*args)
        return _worker_cache[key]

    return wrapper


def _release_memory() -> None:
    """Release unused memory to the OS. The allocators would otherwise stay at their peak usage."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def sanitize_text(text: Column | str = "text") -> Column:
    """Cast to string, replacing nulls with empty strings and invalid UTF-8 with the replacement character."""
    column = F.col(text) if isinstance(text, str) else text
    return F.coalesce(F.make_valid_utf8(column.cast("string")), F.lit(""))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` as a long and the sanitized ``text``."""
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), sanitize_text().alias("text")
    )


def slice_by_bytes(texts: pa.Array, batch_bytes: int = BATCH_BYTES) -> Iterator[slice]:
    """Yield consecutive slices of about ``batch_bytes`` each. Only a slice's last text can cross the limit."""
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64) + 1
    starts = np.searchsorted(
        np.cumsum(sizes) - sizes, np.arange(0, sizes.sum(), batch_bytes)
    )
    return (
        slice(start, stop)
        for start, stop in pairwise(sorted({*starts.tolist(), len(texts)}))
    )


def to_utf8_bytes(texts: pa.Array) -> np.ndarray:
    """Convert texts to a NumPy array of ``bytes`` objects."""
    return texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False)


def flat_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the concatenated text bytes, and the offsets of the texts within it."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def _coalesce_batches(
    batches: Iterator[pa.Array], min_bytes: int
) -> Iterator[pa.Array]:
    """Concatenate consecutive arrays into batches of at least ``min_bytes``. The last batch may be smaller."""
    buffer, buffered_bytes = [], 0
    for texts in batches:
        buffer.append(texts)
        buffered_bytes += texts.nbytes
        if buffered_bytes >= min_bytes:
            yield pa.concat_arrays(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.concat_arrays(buffer)


def make_arrow_udf(func: Callable, return_type: pa.DataType) -> Callable[..., Column]:
    """Wrap ``func`` as an Arrow UDF. Its type hints determine whether it takes arrays or an iterator of arrays."""
    _prepare_session(SparkSession.active())
    return F.arrow_udf(func, from_arrow_type(return_type))


def map_texts(
    text: Column | str,
    func: Callable[[pa.Array], pa.Array],
    return_type: pa.DataType,
    batch_bytes: int = BATCH_BYTES,
) -> Column:
    """Compute one value per text. ``func`` receives batches that are sized by bytes and contain no nulls."""

    def apply_sliced(texts: pa.Array) -> pa.Array:
        results = [func(texts[batch]) for batch in slice_by_bytes(texts, batch_bytes)]
        _release_memory()
        return pa.chunked_array(results, return_type).combine_chunks()

    def apply_coalesced(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(func, _coalesce_batches(batches, batch_bytes))
        _release_memory()

    return make_arrow_udf(
        apply_sliced if batch_bytes <= TRANSFER_BYTES else apply_coalesced, return_type
    )(sanitize_text(text))


def map_batches(
    df: DataFrame,
    transform: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: pa.Schema,
) -> DataFrame:
    """Stream each partition through ``transform``, which yields record batches matching ``schema``."""

    def transform_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from transform(batches)
        _release_memory()

    _prepare_session(df.sparkSession)
    return df.mapInArrow(transform_partition, from_arrow_schema(schema))
