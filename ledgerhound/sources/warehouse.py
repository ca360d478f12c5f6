"""The warehouse directory where jobs write their tables.

Parquet has no UPDATE, and a job may fail between two writes. Every write therefore goes to a new directory,
and a job commits by adding a small JSON manifest that lists each table's paths. Commits are atomic: readers see
either the old tables or the new ones, never a mix. Table data files are never overwritten or deleted.

    <root>/_commits/0000000007.json
    <root>/<table>/<folder>/part-*.parquet

Updates are copy-on-write: only files with a changed row are rewritten, and the commit replaces their directory with
its unchanged contents. Bank transactions are partitioned by month when copied, which groups files and paths by age.
"""

import json
import re
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from copy import deepcopy
from dataclasses import asdict, dataclass, field
from functools import reduce
from itertools import accumulate, groupby
from typing import Any
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerhound.errors import SchemaMismatchError, WriteConflictError
from ledgerhound.functions.times import month_start
from ledgerhound.primitives.keyed import filter_join_candidates, sparse_join
from ledgerhound.schema import BANK_TRANSACTIONS, Table
from ledgerhound.session import run_in_parallel
from ledgerhound.sources.files import HadoopFileSystem
from ledgerhound.sources.formats import PARQUET, FileFormat
from ledgerhound.sources.scratch import materialize
from ledgerhound.sources.tables import Folder, Tables

_INPUT_METADATA_KEY = "input"


@dataclass
class _Commit:
    version: int = 0
    columns: dict[str, dict[str, str]] = field(default_factory=dict)
    folders: dict[str, list[str]] = field(default_factory=dict)
    notes: dict[str, Any] = field(default_factory=dict)


@dataclass(frozen=True)
class MaterializedSelection:
    """The materialized ``rows`` of a table that match ``condition``, with each row's source path in ``_file``."""

    condition: Column
    rows: DataFrame


class Snapshot(Tables):
    """A view of the tables as of one commit. DataFrames read from it are unaffected by later commits."""

    def __init__(
        self, spark: SparkSession, root: str, file_format: FileFormat, commit: _Commit
    ):
        self.spark = spark
        self.root = root
        self._format = file_format
        self._commit = commit

    def __contains__(self, name: str) -> bool:
        return name in self._commit.folders

    def __getitem__(self, name: str) -> DataFrame:
        return self._read(name, self.folders(name))

    def folders(self, name: str) -> list[str]:
        """Return a table's data paths, which may be directories or individual files."""
        if name not in self:
            raise KeyError(f"{self.root} has no table {name}")
        return list(self._commit.folders[name])

    def attached(self, name: str) -> list[str]:
        """Return the table's data paths that are external to the warehouse."""
        return [
            path
            for path in self.folders(name)
            if not path.startswith(f"{self.root}/{name}/")
        ]

    def note(self, name: str) -> Any:
        """Return a commit metadata value, such as the last batch that a job applied."""
        return self._commit.notes.get(name)

    def _read(self, name: str, paths: Sequence[str], *extra_exprs: str) -> DataFrame:
        columns = self._commit.columns[name].items()
        if not paths:
            null_exprs = [
                f"CAST(NULL AS {dtype}) AS `{column}`" for column, dtype in columns
            ]
            return self.spark.range(0).selectExpr(*null_exprs).limit(0)
        schema = ", ".join(f"`{column}` {dtype}" for column, dtype in columns)

        def get_input_base_path(path: str) -> str | None:
            match = re.match(rf".*/{re.escape(name)}\.parquet(?=/|$)", path)
            return match and match[0]

        def load(base: str | None, group: list[str]) -> DataFrame:
            # Only attached input needs partition discovery, as its directory names may encode schema columns.
            options = (
                {"recursiveFileLookup": True}
                if not base
                else {} if group == [base] else {"basePath": base}
            )
            df = self.spark.read.load(
                group, self._format.name, schema, **self._format.read_options, **options
            )
            return df.selectExpr(
                *(f"`{column}`" for column, _ in columns), *extra_exprs
            )

        return reduce(
            DataFrame.union,
            (
                load(base, list(group))
                for base, group in groupby(paths, get_input_base_path)
            ),
        )


class WriteTransaction(Snapshot):
    """A set of writes that are committed atomically. Reads within the transaction see its uncommitted writes.

    Each write returns the written rows, read back from their files.
    """

    def append(self, name: str, df: DataFrame) -> DataFrame:
        """Append rows to a table, creating it if it does not exist."""
        return self._write(name, df, keep=self._commit.folders.get(name, []))

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Replace a table's contents with ``df``."""
        return self._write(name, df, keep=[], history=True)

    @contextmanager
    def replace_holding_back(
        self, name: str, df: DataFrame, flag_col: str
    ) -> Iterator[DataFrame]:
        """Replace a table with the rows where ``flag_col`` is false, and yield the flagged rows.

        Both sets are written in one pass. Flagged rows are never part of the table and are deleted on exit.
        """
        path = self.new_folder(name)
        fs = HadoopFileSystem(self.spark, self.root)
        partition_cols = [flag_col]
        columns = dict(df.drop(flag_col).dtypes)
        if name == BANK_TRANSACTIONS.name:
            df = df.withColumn("month", month_start("timestamp"))
            partition_cols = [flag_col, "month"]
        df.write.partitionBy(*partition_cols).format(self._format.name).options(
            **self._format.write_options
        ).save(path)
        unflagged_path = f"{path}/{flag_col}=false"
        flagged_path = f"{path}/{flag_col}=true"
        self.register(
            name, columns, [unflagged_path] if fs.exists(unflagged_path) else []
        )
        try:
            yield (
                self._read(name, [flagged_path])
                if fs.exists(flagged_path)
                else df.select(*columns).limit(0)
            )
        finally:
            fs.remove_folder(flagged_path)

    def append_all(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Append to several tables in parallel."""
        return dict(
            zip(
                tables,
                run_in_parallel(
                    self.spark, lambda item: self.append(*item), tables.items()
                ),
            )
        )

    def replace_all(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Replace several tables in parallel."""
        return dict(
            zip(
                tables,
                run_in_parallel(
                    self.spark, lambda item: self.replace(*item), tables.items()
                ),
            )
        )

    def select(self, name: str, condition: Column) -> MaterializedSelection:
        """Materialize the rows matching ``condition`` for an ``upsert``, which must be the table's next write."""
        return MaterializedSelection(
            condition, materialize(self._with_files(name).where(condition))
        )

    def upsert(
        self,
        name: str,
        df: DataFrame,
        key: str,
        among: MaterializedSelection | None = None,
    ) -> DataFrame:
        """Upsert rows by ``key``, rewriting only the files that contain a matching key.

        If ``among`` is given, only rows in that selection are replaced. Keys are looked up in the selection, so the
        table's files are read just once, to copy the remaining rows without a shuffle.
        """
        old_paths = self.folders(name)
        target_df = self._with_files(name) if among is None else among.rows
        written_df = self.append(name, df)
        keys_df = written_df.select(key)
        new_path = self.folders(name)[-1]
        if old_paths and (files := self._files_holding(target_df, keys_df)):
            stale_files = sorted(map(_normalize_uri, files))
            old_df = self._read(name, stale_files)
            candidates_df = (
                old_df
                if among is None
                else target_df.where(F.col("_file").isin(files)).drop("_file")
            )
            unchanged_df = sparse_join(candidates_df, keys_df, [key], "left_anti")
            if among is not None:
                unchanged_df = old_df.where(
                    ~among.condition.eqNullSafe(True)
                ).unionByName(unchanged_df)
            self._write(
                name,
                unchanged_df,
                keep=[*self._without(name, old_paths, stale_files), new_path],
                history=True,
            )
        return written_df

    def copy_in(self, name: str) -> None:
        """Copy a table's remaining external data into the warehouse."""
        if external_paths := self.attached(name):
            managed_paths = sorted(set(self.folders(name)) - set(external_paths))
            self._write(
                name, self._read(name, external_paths), keep=managed_paths, history=True
            )

    def attach(self, source: Folder, table: Table) -> None:
        """Register the files in ``source`` as a table's entire contents. The files are never modified."""
        self.register(table.name, table.types, source.existing_paths(table.name))
        self.set_note(
            _INPUT_METADATA_KEY,
            HadoopFileSystem(self.spark, source.location).qualified(source.location),
        )

    def compact(self, name: str, newest: int) -> None:
        """Compact a table's last ``newest`` paths into one directory, if it has at least that many."""
        paths = self.folders(name)
        if len(paths) >= newest:
            self._write(name, self._read(name, paths[-newest:]), keep=paths[:-newest])

    def changed_since(self, snapshot: Snapshot) -> list[str]:
        """Return the names of the tables whose data paths differ from those in ``snapshot``."""
        return [
            name
            for name, paths in self._commit.folders.items()
            if paths != snapshot._commit.folders.get(name)
        ]

    def register(
        self, name: str, columns: Mapping[str, str], paths: Sequence[str] = ()
    ) -> None:
        """Register a table's schema and any existing data paths."""
        self._commit.columns[name] = dict(columns)
        self._commit.folders[name] = list(paths)

    def set_note(self, name: str, value: Any) -> None:
        """Store a small JSON-serializable value in the commit metadata."""
        self._commit.notes[name] = value

    def new_folder(self, name: str) -> str:
        """Return a unique output path under the warehouse directory of table ``name``."""
        return f"{self.root}/{name}/{self._commit.version}-{uuid4().hex[:12]}"

    def _write(
        self, name: str, df: DataFrame, keep: Sequence[str], history: bool = False
    ) -> DataFrame:
        columns = self._commit.columns[name] if keep else dict(df.dtypes)
        if dict(df.dtypes) != columns:
            raise SchemaMismatchError(
                f"{name} has the columns {columns}, but the new rows have {df.dtypes}"
            )
        path = self.new_folder(name)
        df = df.selectExpr(*(f"`{column}`" for column in columns))
        writer = df.write
        if history and name == BANK_TRANSACTIONS.name:
            writer = df.withColumn("month", month_start("timestamp")).write.partitionBy(
                "month"
            )
        writer.format(self._format.name).options(**self._format.write_options).save(
            path
        )
        self.register(name, columns, [*keep, path])
        return self._read(name, [path])

    def _with_files(self, name: str) -> DataFrame:
        if paths := self.folders(name):
            return self._read(name, paths, "_metadata.file_path AS _file")
        return self[name].withColumn("_file", F.lit(""))

    def _files_holding(self, df: DataFrame, keys_df: DataFrame) -> list[str]:
        files_df = (
            filter_join_candidates(df, keys_df, keys_df.columns)
            .join(keys_df, keys_df.columns, "left_semi")
            .select("_file")
            .distinct()
        )
        return [file for (file,) in files_df.collect()]

    def _without(
        self, name: str, table_paths: Sequence[str], excluded_files: Sequence[str]
    ) -> Iterator[str]:
        """Yield the minimal set of directories and files that covers ``table_paths`` minus ``excluded_files``."""
        affected = {path for file in excluded_files for path in _path_prefixes(file)}
        for table_path in table_paths:
            if table_path not in affected:
                yield table_path
                continue
            prefixes = (
                _path_prefixes(_normalize_uri(file))
                for file in self._read(name, [table_path]).inputFiles()
            )
            yield from sorted(
                {
                    next((path for path in paths if path not in affected), "")
                    for paths in prefixes
                }
                - {""}
            )


def _normalize_uri(uri: str) -> str:
    """Normalize a file URI to the path format used in commits."""
    return unquote(uri).replace(":///", ":/", 1)


def _path_prefixes(file: str) -> Iterator[str]:
    """Return a file's ancestor directories from the root down, followed by the file itself."""
    return accumulate(file.split("/"), "{}/{}".format)


class Warehouse(Snapshot):
    """The latest committed tables under ``root``. Supports a single writer and any number of concurrent readers."""

    def __init__(
        self, spark: SparkSession, root: str, file_format: FileFormat = PARQUET
    ):
        self._files = HadoopFileSystem(spark, str(root))
        super().__init__(
            spark, self._files.qualified(str(root)), file_format, _Commit()
        )
        self.refresh()

    def refresh(self) -> None:
        """Load the latest commit to pick up changes from other jobs."""
        if latest_path := self._files.last_match(f"{self.root}/_commits/*.json"):
            self._commit = _Commit(**json.loads(self._files.read_text(latest_path)))

    def snapshot(self) -> Snapshot:
        """Return a snapshot of the current tables, isolated from later commits."""
        return Snapshot(self.spark, self.root, self._format, self._commit)

    @contextmanager
    def change(self) -> Iterator[WriteTransaction]:
        """Open a write transaction that commits on exit. Nothing is committed if the block raises."""
        commit = deepcopy(self._commit)
        commit.version += 1
        yield WriteTransaction(self.spark, self.root, self._format, commit)
        path = f"{self.root}/_commits/{commit.version:010d}.json"
        if not self._files.create(path, json.dumps(asdict(commit), indent=1).encode()):
            raise WriteConflictError(f"another job has written {path}")
        self._commit = commit

    def attach(self, source: Folder, *tables: Table) -> None:
        """Register missing tables from the files in ``source``, which are never copied or modified."""
        if missing_tables := [table for table in tables if table.name not in self]:
            with self.change() as txn:
                for table in missing_tables:
                    txn.attach(source, table)

    def declare(self, schemas: Mapping[str, Mapping[str, str]]) -> None:
        """Create an empty table for each entry in ``schemas`` that does not exist yet."""
        if missing_tables := [name for name in schemas if name not in self]:
            with self.change() as txn:
                for name in missing_tables:
                    txn.register(name, schemas[name])


class OverlayTables(Folder):
    """A view that reads each table from ``snapshot`` if present, falling back to ``source``."""

    def __init__(self, source: Folder, snapshot: Snapshot):
        super().__init__(source.spark, source.location)
        self._source, self._written = source, snapshot

    def __getitem__(self, name: str) -> DataFrame:
        return (self._written if name in self._written else self._source)[name]

    def existing_paths(self, name: str) -> list[str]:
        return (
            self._written.folders(name)
            if name in self._written
            else self._source.existing_paths(name)
        )

    def checked(self, name: str) -> DataFrame:
        return (
            self._written[name] if name in self._written else self._source.checked(name)
        )


def open_tables(spark: SparkSession, location: str) -> Folder:
    """Open an input directory or a warehouse. Tables missing from a warehouse are read from its original input."""
    snapshot = Warehouse(spark, location).snapshot()
    return OverlayTables(
        Folder(spark, snapshot.note(_INPUT_METADATA_KEY) or location), snapshot
    )
