"""Collections of named tables, backed by DataFrames or an input folder."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession

from ledgerhound.errors import SchemaMismatchError
from ledgerhound.schema import TABLES
from ledgerhound.sources.files import HadoopFileSystem


class Tables(ABC):
    """A collection of tables keyed by name. Declared tables are also attributes, as in ``tables.customers``."""

    @abstractmethod
    def __getitem__(self, name: str) -> DataFrame:
        """Return the named table as a DataFrame."""

    def __getattr__(self, name: str) -> DataFrame:
        if name not in TABLES:
            raise AttributeError(name)
        return self[name]


class Frames(Tables):
    """Tables backed by caller-supplied DataFrames from any source."""

    def __init__(self, **dfs: DataFrame):
        self._frames = dfs

    def __getitem__(self, name: str) -> DataFrame:
        return self._frames[name]


class Folder(Tables):
    """A read-only folder with one Parquet file or directory ``<name>.parquet`` per table."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = str(location).rstrip("/")

    def path(self, name: str) -> str:
        """Return the path of a table's Parquet file or directory."""
        return f"{self.location}/{name}.parquet"

    def existing_paths(self, name: str) -> list[str]:
        """Return a list with the table's fully qualified path. Raise FileNotFoundError if it does not exist."""
        fs = HadoopFileSystem(self.spark, self.location)
        if not fs.exists(self.path(name)):
            raise FileNotFoundError(f"there is no table at {self.path(name)}")
        return [fs.qualified(self.path(name))]

    def __getitem__(self, name: str) -> DataFrame:
        df = self.spark.read.schema(TABLES[name].ddl).parquet(self.path(name))
        # Partition discovery can add columns or move declared ones to the end.
        return df.selectExpr(*TABLES[name].columns)

    def checked(self, name: str) -> DataFrame:
        """Read a table after validating its schema. An unvalidated read fills missing columns with nulls."""
        actual = dict(
            self.spark.read.option("mergeSchema", True).parquet(self.path(name)).dtypes
        )
        expected = TABLES[name].types
        if actual != expected:
            raise SchemaMismatchError(
                f"{name} is declared as {expected}, but {self.path(name)} holds {actual}"
            )
        return self[name]

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read a log as a file stream, oldest file first. By default a micro-batch reads all new files."""
        reader = self.spark.readStream.schema(TABLES[name].ddl)
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # A plain streaming path must be a directory; a brace glob can also match a single file.
        return reader.parquet(f"{self.location}/{{{name}.parquet}}")
