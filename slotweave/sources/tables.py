"""Table sources: anything that turns a table name into a DataFrame.

The job reads its inputs through a source so that Parquet folders, JDBC
databases and catalog tables are interchangeable.  A source also answers
whether it can serve a table, which is how undelivered content tables are
told apart from missing files or failed reads.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable
from typing import Protocol

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


class TableSource(Protocol):
    def table(self, name: str) -> DataFrame: ...

    def has_table(self, name: str) -> bool: ...


class MissingInputError(ValueError):
    """An input table is absent or lacks a column the job reads."""


class ParquetTables:
    """Tables stored as ``<root>/<name>.parquet`` (a file or a folder).

    DataFrames are created lazily and reused, so a schema is read once per
    table and filters and projections still reach each scan.
    """

    def __init__(self, spark: SparkSession, root: str, suffix: str = ".parquet"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.suffix = suffix
        self._frames: dict[str, DataFrame] = {}
        self._absent: set[str] = set()

    def path(self, name: str) -> str:
        return f"{self.root}/{name}{self.suffix}"

    def table(self, name: str) -> DataFrame:
        if name in self._frames:
            return self._frames[name]
        if name in self._absent:
            raise MissingInputError(f"table {name!r} is not delivered under {self.root}")
        try:
            df = self.spark.read.parquet(self.path(name))
        except AnalysisException as exc:
            # A table that is there but can't be read is an error, not an absent table.
            if exc.getCondition() != "PATH_NOT_FOUND":
                raise
            self._absent.add(name)
            raise MissingInputError(f"table {name!r} is not delivered under {self.root}") from exc
        self._frames[name] = df
        return df

    def has_table(self, name: str) -> bool:
        try:
            self.table(name)
        except MissingInputError:
            return False
        return True

    def state(self, names: Iterable[str]) -> str:
        """A short text that changes when one of these tables is replaced or gets more files."""
        seen = []
        for name in names:
            path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self.path(name))
            files = path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
            if files.exists(path):
                size = files.getContentSummary(path)
                seen.append((name, size.getLength(), size.getFileCount(), files.getFileStatus(path).getModificationTime()))
        return hashlib.sha1(repr(seen).encode()).hexdigest()[:12]

    def stream(self, name: str, max_files_per_trigger: int = 8) -> DataFrame:
        """A table's files as a stream.  New files of a table stored as a folder are read as they arrive."""
        reader = self.spark.readStream.schema(self.table(name).schema).option("maxFilesPerTrigger", max_files_per_trigger)
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self.path(name))
        files = path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        if files.getFileStatus(path).isDirectory():
            return reader.parquet(self.path(name))
        # A stream reads folders only, so a single file is picked from its folder by name.
        return reader.option("pathGlobFilter", f"{name}{self.suffix}").parquet(self.root)

    def query(self, sql: str, tables: Iterable[str]) -> DataFrame:
        """Run Spark SQL over the named tables, bound as query parameters.

        The query refers to each table as ``{name}``.
        """
        return self.spark.sql(sql, **{t: self.table(t) for t in tables})


def require_columns(df: DataFrame, table: str, columns: Iterable[str]) -> DataFrame:
    """Fail early, naming the table, when a column the job reads is absent."""
    have = {c.lower() for c in df.columns}
    missing = [c for c in columns if c.lower() not in have]
    if missing:
        raise MissingInputError(f"table {table!r} lacks column(s) {', '.join(missing)}")
    return df


class FrameTables:
    """Tables given as DataFrames by name, such as catalog tables or views."""

    def __init__(self, frames: dict[str, DataFrame]):
        self.frames = dict(frames)

    def table(self, name: str) -> DataFrame:
        if name not in self.frames:
            raise MissingInputError(f"table {name!r} is not delivered")
        return self.frames[name]

    def has_table(self, name: str) -> bool:
        return name in self.frames
