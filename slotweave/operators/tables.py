"""Small table operators: first values, market filters and table loads."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotweave.operators.content import attach, market_scan_filter, union_all


def first_value(df: DataFrame, column: str, order: str) -> DataFrame:
    """One row holding ``column`` from the row with the smallest ``order``.

    A global aggregate, so it runs distributed and never collects the
    table; on empty input the query fails instead of returning nothing.
    """
    return df.agg(
        F.when(F.count(F.lit(1)) == 0, F.raise_error(F.lit(f"first_value: no rows to take {column} from")))
        .otherwise(F.min_by(F.col(column), F.col(order)))
        .alias("value")
    )


def distinct_locales(frames: Iterable[DataFrame]) -> DataFrame:
    """Every distinct locale over the given tables, with its lower-case form."""
    locales = union_all([df.select("locale") for df in frames]).distinct()
    return locales.select("locale", F.lower("locale").alias("locale_lower"))


def rows_in_markets(df: DataFrame, table_name: str, markets: Iterable[tuple[int, int]]) -> DataFrame:
    """Rows of a content table in any of the given markets: (tpid, eapid, table_name, row_ord)."""
    markets = set(markets)
    if not markets:
        return df.limit(0).select(
            F.col("tpid").cast("int"), F.col("eapid").cast("int"), F.lit(table_name).alias("table_name"),
            F.col("row_ord").cast("bigint"))
    return df.filter(market_scan_filter(markets)).select(
        F.col("tpid").cast("int").alias("tpid"), F.col("eapid").cast("int").alias("eapid"),
        F.lit(table_name).alias("table_name"), F.col("row_ord").cast("bigint").alias("row_ord"),
    )


def load_for_runs(frames: Mapping[str, DataFrame], needs: DataFrame) -> DataFrame | None:
    """Rows of each needed table in each run's market: (run_id, table_name, row_ord).

    ``needs`` holds (run_id, table_name, tpid, eapid), a few rows per run.
    Its markets are collected per table, with row counts, to filter the
    scans; it is broadcast to the filtered content when the counted rows
    are within the broadcast limit, and beyond it each market is spread over tasks.
    """
    wanted = needs.groupBy("table_name", "tpid", "eapid").agg(F.count(F.lit(1)).alias("n")).collect()
    by_table: dict[str, set] = {}
    rows_per_table: dict[str, int] = {}
    for r in wanted:
        by_table.setdefault(r.table_name, set()).add((r.tpid, r.eapid))
        rows_per_table[r.table_name] = rows_per_table.get(r.table_name, 0) + r.n
    out = []
    for t, markets in sorted(by_table.items()):
        if t not in frames:
            continue
        rows = rows_in_markets(frames[t], t, markets)
        run_needs = needs.filter(F.col("table_name") == F.lit(t)).select("run_id", "table_name", "tpid", "eapid")
        tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        loaded = attach(run_needs, rows, rows_per_table[t], ["table_name", "tpid", "eapid"], tasks, spread=["row_ord"])
        out.append(loaded.select("run_id", "table_name", "row_ord"))
    return union_all(out)
