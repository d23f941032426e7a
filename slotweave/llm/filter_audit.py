"""How filters of a corpus interact: what each removes in every order in which they can be applied.

A document's failures are a mask with one bit per filter.  All that matters is how
many documents of a group have each mask, so documents are first counted by mask.  A
mask's count is then folded across the array of all filter orders, which gives what it
adds to each step of each order.  The masks of a group are merged by elementwise sums.
"""

from __future__ import annotations

from itertools import permutations

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slotweave.llm.staging import staged

MIN_WORDS = 200
MIN_DISTINCT_SHARE = 50
MAX_CAPITALS_SHARE = 2
CAPITALS = bytes(range(65, 91))
SYMBOLS = b"#$%&*|"
# Filters whose orders still fit in one row.
MOST_FILTERS = 6

WEIGHTS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost")


def text_failures(text: str | None) -> int:
    """Bits of the filters that a text fails.

    It is short (1), repeats its words (2), has many capitals (4) or holds odd symbols (8).  Words are
    separated by ASCII white space, and a null text is an empty one.
    """
    data = (text or "").encode()
    # On bytes, split() parts words at ASCII white space only.
    words = data.split()
    capitals = len(data) - len(data.translate(None, CAPITALS))
    return ((len(words) < MIN_WORDS) | (100 * len(set(words)) < MIN_DISTINCT_SHARE * len(words)) << 1
            | (100 * capitals > MAX_CAPITALS_SHARE * len(text or "")) << 2 | (len(data.translate(None, SYMBOLS)) < len(data)) << 3)


def failed_filters(text: Column) -> Column:
    """:func:`text_failures` of a text column."""

    @F.pandas_udf("int")
    def check(texts: pd.Series) -> pd.Series:
        return pd.Series(map(text_failures, texts), dtype="int32")

    return check.asNondeterministic()(text)


def filter_interactions(docs: DataFrame, labels: DataFrame, failures: Column, filters: str = "ABCD", copies: str | None = "E",
                        id_col: str = "doc_id", text_col: str = "text", part_col: str = "source",
                        good_col: str = "quality", toxic_col: str = "toxic") -> DataFrame:
    """Count what filters keep and remove, per group of documents, order of the filters and step.

    ``failures`` has a bit for each letter of ``filters``, the lowest for the first, that says if a
    document fails it; a null counts as no failure.  The filter named ``copies``, if any, fails
    documents whose text a smaller id has.

    Returns (part, filter_order, step) with the counts of documents ``kept`` after the step,
    ``removed`` by it, ``redundant`` (they fail its filter but went earlier), ``unique_fails``
    (they fail its filter only), ``good_lost`` and ``toxic_lost`` (removed with the label 1), and
    ``shapley``: what its filter removes summed over all orders.

    A null text is an empty one, and null and empty groups are one.  Of rows with the same text
    and smallest id, one is the original; a null id is larger than any other.  Repeated labels
    of a document count once, as the largest.  Other columns are ignored.  An empty table gives no rows.
    """
    letters = filters + (copies or "")
    if len(letters) > MOST_FILTERS:
        raise ValueError(f"orders of more than {MOST_FILTERS} filters don't fit in one row")
    bit = {letter: 1 << i for i, letter in enumerate(letters)}
    text = F.coalesce(F.col(text_col), F.lit(""))
    marks = labels.where(F.col(id_col).isNotNull()).groupBy(F.col(id_col).alias("id")).agg(
        *[F.coalesce(F.max(F.col(c)) == 1, F.lit(False)).alias(name) for c, name in ((good_col, "good"), (toxic_col, "toxic"))])
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(part_col, F.lit("")).alias("part"), F.coalesce(failures, F.lit(0)).alias("mask"),
                       (F.sha2(text, 256) if copies else F.lit("")).alias("text")).join(marks, "id", "left")
    kinds = ["part", "mask", F.coalesce("good", F.lit(False)).alias("good"), F.coalesce("toxic", F.lit(False)).alias("toxic")]
    kind = F.struct("part", "mask", "good", "toxic")
    cells = rows.groupBy("text", *kinds).agg(F.count(F.lit(1)).alias("n"), F.min(F.struct(F.col("id").isNull(), "id")).alias("first"))
    if copies:
        cells = staged(cells, "masks")
        # All documents of a text count as copies, but for the first of them.
        originals = cells.groupBy("text").agg(F.min(F.struct("first", kind.alias("kind"))).alias("original")).select("original.kind.*")
        copied = (F.col("mask") + bit[copies]).alias("mask")
        cells = (cells.select("part", copied, "good", "toxic", "n")
                 .union(originals.select("part", "mask", "good", "toxic", F.lit(1).cast("bigint")))
                 .union(originals.select("part", copied, "good", "toxic", F.lit(-1).cast("bigint"))))
    masks = cells.groupBy("part", "mask").agg(F.sum("n").alias("n"), *[
        F.coalesce(F.sum(F.when(F.col(c), F.col("n"))), F.lit(0)).alias(c) for c in ("good", "toxic")])

    orders = F.array(*[F.array(*[F.lit(bit[x]) for x in order]) for order in permutations(letters)])
    names = F.array(*[F.lit("".join(order)) for order in permutations(letters)])
    # An array is never empty here; the outer form spares Spark from building it twice to check that.
    merged = masks.select("part", F.posexplode_outer(_steps(orders)).alias("at", "made")).groupBy("part", "at").agg(
        F.first("made.filter").alias("filter"), *[F.sum(f"made.{w}").alias(w) for w in WEIGHTS])
    return merged.select(
        "part", names[F.floor(F.col("at") / len(letters)).cast("int")].alias("filter_order"),
        (F.col("at") % len(letters) + 1).cast("int").alias("step"), *WEIGHTS,
        F.sum("removed").over(Window.partitionBy("part", "filter")).alias("shapley"))


def _steps(orders: Column) -> Column:
    """What one mask's documents add to every step of every order."""
    none = F.array().cast("array<struct<filter:int,%s>>" % ",".join(f"{w}:bigint" for w in WEIGHTS))

    def fold(order: Column) -> Column:
        start = F.struct(F.lit(0).alias("before"), none.alias("steps"))
        return F.aggregate(order, start, step, lambda state: state["steps"])

    def step(state: Column, bit: Column) -> Column:
        before, mask = state["before"], F.col("mask")
        fails, gone = mask.bitwiseAND(bit) != 0, mask.bitwiseAND(before) != 0
        count = lambda when, n: F.when(when, F.col(n)).otherwise(F.lit(0).cast("bigint"))
        weights = (count(~fails & ~gone, "n"), count(fails & ~gone, "n"), count(fails & gone, "n"), count(mask == bit, "n"),
                   count(fails & ~gone, "good"), count(fails & ~gone, "toxic"))
        made = F.struct(bit.alias("filter"), *[w.alias(name) for name, w in zip(WEIGHTS, weights)])
        return F.struct(before.bitwiseOR(bit).alias("before"), F.concat(state["steps"], F.array(made)).alias("steps"))

    return F.flatten(F.transform(orders, fold))

