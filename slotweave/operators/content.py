"""Keyed content: from content tables to the long-form lookup.

Column names come from data (the templates), so a small metadata query
first collects the *shapes* the specs need: for each content table, the
distinct key-column lists, the markets asking for each and the value
columns they read.  That metadata is bounded by the template catalogue,
never by content.  Everything after it is one distributed plan per table:

1. scan the table once, filtered to the markets that need it (the
   predicate reaches the Parquet or JDBC scan),
2. emit each row once per shape that applies to its market, with that
   shape's composite key,
3. keep the last delivered row per (market, shape, key), by its ``row_ord``
   alone: long texts stay behind, and a hot key (one destination holding a
   large share of rows) is reduced inside each map task before the shuffle,
4. give the winning rows their texts, so each row's texts are shuffled once,
   however many shapes the table has,
5. unpivot the winners to ``(column, value)`` and attach them to the specs
   that need them; the needs are few (runs x slots x columns) and are
   broadcast when a count check allows, otherwise joined through salted
   buckets so no single task receives a whole shape.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slotweave.functions.text import column_text, composite_key

# Largest number of need rows broadcast to the content side.
BROADCAST_NEEDS_LIMIT = 500_000

Market = tuple[int, int]
# What names one row of a content table; rows that agree in it are copies.
ROW = ("tpid", "eapid", "row_ord")


@dataclass(frozen=True)
class Shape:
    """One key-column list of one table, and who needs it.

    ``markets`` is None when every market counts.  ``columns`` are the
    lower-cased value columns to carry.
    """

    table_name: str
    key_cols: tuple[str, ...]
    markets: frozenset[Market] | None = None
    columns: tuple[str, ...] = ()


class ShapeError(ValueError):
    """A shape names a column its table lacks."""


def _resolver(df: DataFrame) -> dict[str, str]:
    return {c.lower(): c for c in df.columns}


def market_code(tpid: Column, eapid: Column) -> Column:
    """One 64-bit code per (tpid, eapid) pair, for hash-set membership tests."""
    return F.shiftleft(tpid.cast("bigint"), 32).bitwiseOR(eapid.cast("bigint").bitwiseAND(F.lit(0xFFFFFFFF)))


def _code(market: Market) -> int:
    t, e = market
    return (int(t) << 32) | (int(e) & 0xFFFFFFFF)


def _market_predicate(markets: Iterable[Market]) -> Column:
    """True for rows in one of the markets: one hash-set lookup per row."""
    markets = sorted(set(markets))
    if not markets:
        return F.lit(False)
    return market_code(F.col("tpid"), F.col("eapid")).isin(*[_code(m) for m in markets])


def market_scan_filter(markets: Iterable[Market]) -> Column:
    """Filter on the markets, in a form Parquet and JDBC can push down.

    The single-column ``IN`` lists let the scan skip row groups by their
    statistics; the pair test then keeps exact matches only.
    """
    markets = set(markets)
    tpids = sorted({t for t, _ in markets})
    eapids = sorted({e for _, e in markets})
    return F.col("tpid").isin(*tpids) & F.col("eapid").isin(*eapids) & _market_predicate(markets)


def key_parts(df: DataFrame, shape: Shape) -> list[Column]:
    """Text of each non-empty key column of the shape, in order."""
    resolve = _resolver(df)
    parts = []
    for k in shape.key_cols:
        if k == "":
            continue
        name = resolve.get(k.lower())
        if name is None:
            raise ShapeError(f"table {shape.table_name!r} has no column {k!r}")
        parts.append(column_text(df.schema, name))
    return parts


def shape_labels(shapes: Sequence[Shape]) -> tuple[Column, Column]:
    """``table_name`` and ``key_cols`` for the ``_shape`` index column."""
    idx = F.col("_shape")
    table = key_cols = None
    for i, s in enumerate(shapes):
        arr = F.array(*[F.lit(k) for k in s.key_cols]).cast("array<string>")
        table = (F.when if table is None else table.when)(idx == F.lit(i), F.lit(s.table_name))
        key_cols = (F.when if key_cols is None else key_cols.when)(idx == F.lit(i), arr)
    return table, key_cols


def _shared_markets(shapes: Sequence[Shape]) -> set[Market] | None:
    """All markets that any of the shapes needs, or None if one needs every market."""
    return None if any(s.markets is None for s in shapes) else set().union(*[s.markets for s in shapes])


def _value_columns(df: DataFrame, shapes: Sequence[Shape]) -> list[str]:
    """The value columns that any of the shapes needs, in the order of their texts."""
    names, have = sorted({c for s in shapes for c in s.columns}), _resolver(df)
    for c in names:
        if c not in have:
            raise ShapeError(f"table {shapes[0].table_name!r} has no column {c!r}")
    return names


def explode_shapes(
    df: DataFrame,
    shapes: Sequence[Shape],
    *,
    with_values: bool = False,
    with_parts: bool = False,
    keep: Sequence[Column] = (),
) -> tuple[DataFrame, list[str]]:
    """Rows of one content table, once per shape that applies to them.

    Columns: tpid, eapid, row_ord, ``_shape`` (index into ``shapes``),
    lookup_key, optionally ``parts`` (the key texts) and ``v`` (a struct of
    value texts, null where a shape does not need the column), then
    ``keep``.  Returns the frame and the value column order in ``v``.
    """
    resolve = _resolver(df)
    value_cols = _value_columns(df, shapes) if with_values else []
    all_markets = _shared_markets(shapes)
    if all_markets is not None:
        df = df.filter(market_scan_filter(all_markets))
    elements = []
    filtered = False
    for i, s in enumerate(shapes):
        parts = key_parts(df, s)
        fields = [F.lit(i).alias("_shape"), composite_key(*parts).alias("lookup_key")]
        if with_parts:
            fields.append(F.array(*parts).cast("array<string>").alias("parts"))
        if with_values:
            wanted = set(s.columns)
            v = [
                (column_text(df.schema, resolve[c]) if c in wanted else F.lit(None).cast("string")).alias(f"v{j}")
                for j, c in enumerate(value_cols)
            ]
            fields.append(F.struct(*v).alias("v"))
        element = F.struct(*fields)
        if s.markets is not None and s.markets != all_markets:
            element = F.when(_market_predicate(s.markets), element)
            filtered = True
        elements.append(element)
    base = df.select(
        F.col("tpid").cast("int").alias("tpid"),
        F.col("eapid").cast("int").alias("eapid"),
        F.col("row_ord").cast("bigint").alias("row_ord"),
        *keep,
        F.explode(F.array(*elements)).alias("_e"),
    )
    if filtered:
        base = base.filter(F.col("_e").isNotNull())
    out = base.select("tpid", "eapid", "row_ord", *[c for c in base.columns if c not in ("tpid", "eapid", "row_ord", "_e")],
                      "_e.*")
    return out, value_cols


def _unpivot_values(df: DataFrame, shapes: Sequence[Shape], value_cols: list[str]) -> DataFrame:
    """One row per needed value column: ``column_lower`` and ``value``."""
    pos = {c: j for j, c in enumerate(value_cols)}
    idx = F.col("_shape")
    arr = None
    for i, s in enumerate(shapes):
        items = F.array(*[F.struct(F.lit(c).alias("column_lower"), F.col(f"v.v{pos[c]}").alias("value"))
                          for c in s.columns])
        arr = (F.when if arr is None else arr.when)(idx == F.lit(i), items)
    return df.select(*[c for c in df.columns if c != "v"], F.inline(arr))


def with_row_values(rows: DataFrame, df: DataFrame, shapes: Sequence[Shape],
                    keep: Sequence[Column] = ()) -> tuple[DataFrame, list[str]]:
    """Keyed rows of :func:`explode_shapes` with the texts of their values.

    Adds ``v``, a struct of value texts as :func:`explode_shapes` gives it, and
    ``keep``.  Returns the frame and the value column order in ``v``.
    """
    resolve, value_cols, markets = _resolver(df), _value_columns(df, shapes), _shared_markets(shapes)
    if markets is not None:
        df = df.filter(market_scan_filter(markets))
    texts = df.select(
        F.col("tpid").cast("int").alias("tpid"), F.col("eapid").cast("int").alias("eapid"),
        F.col("row_ord").cast("bigint").alias("row_ord"), *keep,
        *[column_text(df.schema, resolve[c]).alias(f"_text{j}") for j, c in enumerate(value_cols)])
    # Of copies, the first one counts.  They are told apart in the order that the join needs anyway.
    copies = Window.partitionBy(*ROW).orderBy("row_ord")
    once = texts.withColumn("_copy", F.lag("row_ord").over(copies)).filter(F.col("_copy").isNull()).drop("_copy")
    v = []
    for j, c in enumerate(value_cols):
        wanted = [i for i, s in enumerate(shapes) if c in s.columns]
        text = F.col(f"_text{j}")
        v.append((text if len(wanted) == len(shapes) else F.when(F.col("_shape").isin(*wanted), text)).alias(f"v{j}"))
    joined = rows.join(once, list(ROW)).withColumn("v", F.struct(*v))
    return joined.drop(*[f"_text{j}" for j in range(len(value_cols))]), value_cols


def _winners(df: DataFrame, shapes: Sequence[Shape], keep: Sequence[Column] = ()) -> tuple[DataFrame, list[str]]:
    """The last delivered row per (market, shape, lookup_key), with its values and ``keep``."""
    rows, _ = explode_shapes(df, shapes)
    last = rows.groupBy("tpid", "eapid", "_shape", "lookup_key").agg(F.max("row_ord").alias("row_ord"))
    return with_row_values(last, df, shapes, keep)


def winning_values(df: DataFrame, shapes: Sequence[Shape]) -> DataFrame:
    """Per (market, shape, lookup_key) the values of the last delivered row.

    Columns: table_name, key_cols, tpid, eapid, lookup_key, column_lower,
    value, row_ord.  A null key is one key.
    """
    winners, value_cols = _winners(df, shapes)
    table, key_cols = shape_labels(shapes)
    long = _unpivot_values(winners, shapes, value_cols)
    return long.select(
        table.alias("table_name"), key_cols.alias("key_cols"),
        "tpid", "eapid", "lookup_key", "column_lower", "value", "row_ord",
    )


def winning_rows(df: DataFrame, shapes: Sequence[Shape], keep: Sequence[Column] = ()) -> DataFrame:
    """Per (market, shape, lookup_key) the last delivered row, with its values in one map.

    Columns: table_name, key_cols, tpid, eapid, lookup_key, row_ord, ``values``
    (lower-case column name to text, for the columns that any shape of the
    table needs) and ``keep``.  A null key is one key.
    """
    winners, value_cols = _winners(df, shapes, keep)
    kept = [c for c in winners.columns if c not in (*ROW, "_shape", "lookup_key", "v")]
    table, key_cols = shape_labels(shapes)
    return winners.select(
        table.alias("table_name"), key_cols.alias("key_cols"), "tpid", "eapid", "lookup_key", "row_ord",
        value_map(value_cols, F.col("v")).alias("values"), *kept)


def value_map(value_cols: Sequence[str], v: Column) -> Column:
    """The struct of value texts that :func:`explode_shapes` gives, as a map by column name."""
    pairs = [x for j, c in enumerate(value_cols) for x in (F.lit(c), v[f"v{j}"])]
    return F.create_map(*pairs).cast("map<string,string>")


def projected_values(df: DataFrame, shapes: Sequence[Shape]) -> DataFrame:
    """Every content row of the shapes' markets, per needed value column.

    Like :func:`winning_values` before duplicates are resolved.  Rows of a
    market follow each other within a task: the same slots show them, so files
    of the result repeat the same short pattern of runs and slots.
    """
    rows, value_cols = explode_shapes(df.sortWithinPartitions("tpid", "eapid"), shapes, with_values=True)
    table, key_cols = shape_labels(shapes)
    long = _unpivot_values(rows, shapes, value_cols)
    return long.select(
        table.alias("table_name"), key_cols.alias("key_cols"),
        "tpid", "eapid", "row_ord", "lookup_key", "column_lower", "value",
    )


def union_all(frames: Sequence[DataFrame]) -> DataFrame | None:
    """Union frames as a balanced tree, keeping the plan shallow."""
    frames = list(frames)
    if not frames:
        return None
    while len(frames) > 1:
        frames = [a.unionByName(b) if b is not None else a
                  for a, b in zip(frames[::2], frames[1::2] + [None] * (len(frames) % 2))]
    return frames[0]


def attach(needs: DataFrame, content: DataFrame, need_rows: int, on: Sequence[str], salt_buckets: int,
           spread: Sequence[str] = ("lookup_key", "row_ord")) -> DataFrame:
    """Join the few need rows to the many content rows.

    Needs are broadcast when ``need_rows`` is within the limit.  Otherwise
    both sides are bucketed by a salt drawn from the ``spread`` columns of the
    content, so each value of ``on`` spreads over ``salt_buckets`` tasks.
    """
    if need_rows <= BROADCAST_NEEDS_LIMIT:
        return content.join(F.broadcast(needs), list(on))
    salted_content = content.withColumn("_salt", F.pmod(F.xxhash64(*spread), F.lit(salt_buckets)))
    salted_needs = needs.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salt_buckets - 1))))
    return salted_content.join(salted_needs, [*on, "_salt"]).drop("_salt")
