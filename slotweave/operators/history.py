"""Which content row served each lookup key at any time.

A row exists from its ``updated_utc`` on, and a key is served by its existing row
with the greatest ``row_ord``.  So a row serves only if no row with a greater
``row_ord`` came before it or with it, and until the next such row comes.

Most keys have few rows, which one task puts in order after a single shuffle.  One key may
hold a large share of all rows, though.  Such a key's rows are spread by day: each day is told
the greatest ``row_ord`` of the days before it and when the next day that changes the key does
so, and is then worked out by itself.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slotweave.operators import content as C

UPDATED = "updated_utc"
KEY = ("tpid", "eapid", "_shape", "_key")
# Keys are counted in this many groups, so that counting shuffles next to nothing.
KEY_GROUPS = 1 << 16
# Keys of groups with more rows than this are spread by day.
LARGE_GROUP = 100_000


def _served_at_once(rows: DataFrame) -> DataFrame:
    """The rows that ever serve their key, with ``valid_to``, if no key has too many rows for one task."""
    within = Window.partitionBy("tpid", "eapid", "_shape", "lookup_key").orderBy("valid_from", F.desc("row_ord"))
    # A row without a position comes before all others.  Copies of a row aren't greater than the first one, so they don't serve.
    position = F.coalesce("row_ord", F.lit(-(1 << 63)))
    earlier = F.max(position).over(within.rowsBetween(Window.unboundedPreceding, -1))
    return (
        rows.withColumn("_serves", F.coalesce(position > earlier, F.lit(True)))
        .where("_serves and valid_from is not null and tpid is not null and eapid is not null").drop("_serves")
        .withColumn("valid_to", F.lead("valid_from").over(within))
    )


def _served_by_day(rows: DataFrame) -> DataFrame:
    """Like :func:`_served_at_once`, for keys of any number of rows."""
    columns = rows.columns
    rows = rows.dropDuplicates(["tpid", "eapid", "_shape", "lookup_key", "row_ord"]).withColumns({
        "_key": F.coalesce(F.concat(F.lit("="), "lookup_key"), F.lit("")), "_day": F.unix_date(F.to_date("valid_from"))})
    days = Window.partitionBy(*KEY).orderBy("_day")
    # Rows combine before they are shuffled, so a key has one row per day here.
    latest = rows.groupBy(*KEY, "_day").agg(F.max("row_ord").alias("_last")).withColumn(
        "_before", F.max("_last").over(days.rowsBetween(Window.unboundedPreceding, -1)))
    # A day that reaches no greater row changes nothing.  The first change of the next day that does ends this day's last row.
    changing = latest.where("_before is null or _last > _before").select(*KEY, "_day", "_before")
    within = Window.partitionBy(*KEY, "_day").orderBy("valid_from", F.desc("row_ord"))
    earlier = F.greatest("_before", F.max("row_ord").over(within.rowsBetween(Window.unboundedPreceding, -1)))
    serving = (
        rows.join(changing, [*KEY, "_day"]).withColumn("_earlier", earlier)
        .where("_earlier is null or row_ord > _earlier").withColumn("_next", F.lead("valid_from").over(within))
    )
    starts = serving.groupBy(*KEY, "_day").agg(F.min("valid_from").alias("_start")).withColumn("_after", F.lead("_start").over(days))
    found = serving.join(starts.select(*KEY, "_day", "_after"), [*KEY, "_day"])
    return found.select(*columns, F.coalesce("_next", "_after").alias("valid_to"))


def serving_periods(df: DataFrame, shapes: Sequence[C.Shape], with_values: bool = False, large_group: int = LARGE_GROUP) -> DataFrame:
    """Every row of a content table that ever serves a key, with the time from and until which it does.

    Columns: table_name, key_cols, tpid, eapid, lookup_key, row_ord, valid_from, valid_to (null if nothing took
    over) and, if asked for, ``values`` (lower-case column name to text).  The period includes
    ``valid_from``, not ``valid_to``.  In a table without ``updated_utc``, the last delivered row of each key
    always serves, and both times are null.  A null key is one key, and repeated rows count once.

    Keys are counted first, to spread those with more than some ``large_group`` rows over tasks.
    """
    table, key_cols = C.shape_labels(shapes)
    labels = [table.alias("table_name"), key_cols.alias("key_cols"), "tpid", "eapid", "lookup_key", "row_ord"]
    if UPDATED not in (c.lower() for c in df.columns):
        always = C.winning_rows(df, shapes) if with_values else C.winning_rows(df, [C.Shape(s.table_name, s.key_cols, s.markets) for s in shapes])
        never = [F.lit(None).cast("timestamp").alias(c) for c in ("valid_from", "valid_to")]
        return always.select("table_name", "key_cols", "tpid", "eapid", "lookup_key", "row_ord", *never, *(["values"] if with_values else []))

    rows, _ = C.explode_shapes(df, shapes, keep=[F.col(UPDATED).alias("valid_from")])
    group = F.pmod(F.xxhash64("tpid", "eapid", "_shape", "lookup_key"), F.lit(KEY_GROUPS))
    # Only the numbers of large groups reach the driver.
    large = [r[0] for r in rows.groupBy(group.alias("g")).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > large_group).select("g").collect()]
    if large:
        found = _served_at_once(rows.where(~group.isin(large))).unionByName(_served_by_day(rows.where(group.isin(large))))
    else:
        found = _served_at_once(rows)
    values = []
    if with_values:
        # Only rows that ever serve a key get their texts.
        found, value_cols = C.with_row_values(found, df, shapes)
        values = [C.value_map(value_cols, F.col("v")).alias("values")]
    return found.select(*labels, "valid_from", "valid_to", *values)


def serves_at(time: str) -> Column:
    """Whether a serving period includes the time in this column."""
    return F.coalesce(F.col("valid_from") <= F.col(time), F.lit(True)) & F.coalesce(F.col("valid_to") > F.col(time), F.lit(True))
