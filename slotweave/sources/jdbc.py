"""JDBC sources for content tables and the content registry.

Content tables live in two databases: the main one and a linked one that
the registry points some tables to.  Both are read with Spark's JDBC data
source.  A scan is split into ``num_partitions`` range reads, so a large table
is not pulled through a single connection: in equal steps between bounds that
the caller knows, or in ranges that hold about as many rows each.  Filters and
projections that Spark can translate (such as the market filter) are pushed
into the database query.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class RangeSplit:
    """How to split one table's JDBC scan into parallel range reads."""

    column: str
    lower_bound: int
    upper_bound: int
    num_partitions: int


@dataclass(frozen=True)
class BalancedSplit:
    """Parallel range reads of about as many rows each, however the keys are distributed.

    ``columns`` order the rows.  Further columns cut the rows that share the first one's value,
    so together they should be nearly unique.  The database needs an index on them to find the
    limits fast.
    """

    columns: tuple[str, ...]
    num_partitions: int


def _quoted(text: str) -> str:
    return "'%s'" % text.replace("'", "''")


def _beyond(limit: tuple[tuple[str, object], ...], sign: str, last: str) -> str:
    """SQL that a row lies beyond a limit in the order of its columns; ``last`` compares the last column."""
    (column, value), *rest = limit
    text = str(value) if isinstance(value, (int, float, Decimal)) else _quoted(str(value))
    if not rest:
        return f"{column} {last} {text}"
    return f"({column} {sign} {text} OR ({column} = {text} AND {_beyond(tuple(rest), sign, last)}))"


@dataclass
class JdbcTables:
    """Tables of one JDBC database, named through ``name_pattern``.

    ``name_pattern`` turns a table name into the database's name for it, for
    example ``"content.dbo.{table}"`` or ``"content.{table}"``.  ``options``
    carry the driver class, user and password; nothing is hard-coded.

    ``catalog_query`` gives a row if the database has the table.  Databases report
    a missing table in words of their own, so their catalogue is asked instead.
    """

    spark: SparkSession
    url: str
    options: dict[str, str] = field(default_factory=dict)
    name_pattern: str = "{table}"
    splits: dict[str, RangeSplit | BalancedSplit] = field(default_factory=dict)
    fetch_size: int = 10_000
    catalog_query: str = "SELECT table_name FROM information_schema.tables WHERE table_name = '{table}'"

    def _reader(self):
        reader = self.spark.read.format("jdbc").option("url", self.url).option("fetchsize", self.fetch_size)
        for k, v in self.options.items():
            reader = reader.option(k, v)
        return reader

    def ranges(self, name: str, split: BalancedSplit) -> list[str]:
        """Conditions of which every row meets exactly one; each range starts at a row that the database counted off.

        Only the rows at the limits reach the driver.  Rows with a null in the columns are a range of their own.
        """
        table, columns = self.name_pattern.format(table=name), ", ".join(split.columns)
        known = " AND ".join(f"{c} IS NOT NULL" for c in split.columns)
        total = int(self.query(f"SELECT COUNT(*) AS total FROM {table} WHERE {known}").first()[0])
        places = sorted({total * i // split.num_partitions + 1 for i in range(1, split.num_partitions)} - {1, total + 1})
        rows = self.query(
            f"SELECT {columns}, place FROM (SELECT {columns}, ROW_NUMBER() OVER (ORDER BY {columns}) AS place FROM {table} "
            f"WHERE {known}) numbered WHERE place IN ({', '.join(map(str, places))})").collect() if places else []
        # Rows that are alike in all columns stay together, so they may be at several places.
        limits = list(dict.fromkeys(tuple(zip(split.columns, r)) for r in sorted(rows, key=lambda r: r[-1])))
        starts = [known, *[_beyond(limit, ">", ">=") for limit in limits]]
        ends = [*[_beyond(limit, "<", "<") for limit in limits], known]
        return [*[f"{a} AND {b}" for a, b in zip(starts, ends)], " OR ".join(f"{c} IS NULL" for c in split.columns)]

    def table(self, name: str) -> DataFrame:
        split = self.splits.get(name)
        if isinstance(split, BalancedSplit):
            return self._reader().jdbc(self.url, self.name_pattern.format(table=name), predicates=self.ranges(name, split))
        reader = self._reader().option("dbtable", self.name_pattern.format(table=name))
        if split is not None:
            reader = (
                reader.option("partitionColumn", split.column)
                .option("lowerBound", split.lower_bound)
                .option("upperBound", split.upper_bound)
                .option("numPartitions", split.num_partitions)
            )
        return reader.load()

    def has_table(self, name: str) -> bool:
        """Whether the database has the table.  A failed login or connection is an error, not an answer."""
        return not self.query(self.catalog_query.format(table=name.replace("'", "''"))).isEmpty()

    def query(self, sql: str) -> DataFrame:
        """Run a caller's query in the database and return its rows."""
        return self._reader().option("query", sql).load()
