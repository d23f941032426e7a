"""Mix sources to target weights by Pareto order sampling.

A source's target in words sets how many copies are expected of each of its
documents.  Longer documents have more context to learn from, so the number grows
with the logarithm of a document's length.  Its whole part is given for certain.
The fraction left over is the document's inclusion probability in a sample.  Pareto
order sampling ranks documents by their random odds divided by their inclusion odds
and takes them in this order until the source's target is met.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slotweave.llm.columns import others, unused
from slotweave.llm.staging import staged

WORD = r"[^\x20\x09-\x0D]+"
# The rank that meets a target is narrowed down by this factor at once, and so many times, before rows are ranked one by one.
STEPS = 256
NARROWED = 2
# Tables with a row per source are sent to every task up to this many rows.
FEW_SOURCES = 200_000
MIXED = ("size", "source_size", "target", "copies")


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, most: int) -> DataFrame:
    """Targets per source from (key, source, source_size).

    Sources in code point order, null last, take ``weights`` in turn and split
    ``share`` of all words by them.  No target exceeds ``most`` times its source;
    what is above is split again among the others.
    """
    turn = F.row_number().over(Window.orderBy(F.col("source").isNull(), "source")) - 1
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), (turn % len(weights) + 1).cast("int"))
    sizes = staged(sizes.withColumns({"weight": weight, "limit": F.col("source_size") * most}), "sources")
    total = share * (sizes.agg(F.sum("source_size")).first()[0] or 0)
    level, before = 0.0, None
    while level != before:
        full = F.col("limit") <= F.lit(level) * F.col("weight")
        taken, rest = sizes.agg(F.sum(F.when(full, F.col("limit"))), F.sum(F.when(~full, F.col("weight")))).first()
        level, before = (total - (taken or 0)) / rest if rest else float("inf"), level
    return sizes.select("key", "source_size", F.least("limit", F.lit(level) * F.col("weight")).alias("target"))


def document_weight(size: Column) -> Column:
    """How much a document is wanted, by its words: one more each time that its length doubles."""
    return F.floor(F.log2(size + 1)) + 1


def _with_factors(plans: DataFrame, rows: DataFrame, most: int) -> DataFrame:
    """Add ``factor``: a document's expected copies are this times its weight, ``most`` at most, and meet the target in sum."""
    # There are as many weights as a length can double, so a source has few rows here.
    classes = rows.groupBy("key", document_weight(F.col("size")).alias("weight")).agg(F.sum("size").alias("words"))
    above = Window.partitionBy("key").orderBy(F.desc("weight"))
    whole = Window.partitionBy("key")
    # If the heaviest documents have all the copies they can get, the others share what is left by weight.
    full = F.sum("words").over(above) - F.col("words")
    wanted = F.col("words") * F.col("weight")
    shared = F.sum(wanted).over(whole) - F.sum(wanted).over(above) + wanted
    left = classes.join(plans.select("key", "target"), "key").select(
        "key", F.try_divide(F.col("target") - most * full, shared).alias("factor"))
    return plans.join(left.groupBy("key").agg(F.coalesce(F.max("factor"), F.lit(0.0)).alias("factor")), "key")


def _copies(size: Column, factor: Column, most: int) -> Column:
    """Expected copies of a document."""
    return F.round(F.least(factor * document_weight(size), F.lit(float(most))), 9)


def mixed(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
          weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, most: int = 2, seed: int = 17) -> DataFrame:
    """Say how many copies of each document a mix takes.

    Returns ``docs`` with four columns, which replace any of the same names:
    ``size`` (words), ``source_size`` (words of its source), ``target`` (words that
    the mix wants of its source) and ``copies`` (0 to ``most``).

    A source's copies hold its target to within about half a document.  The draw
    depends on the id, the text and ``seed`` alone, so a rerun agrees, and repeated
    rows are taken or left together.  A null text has no words.  A null source is a
    source of its own.  An empty table gives an empty result.
    """
    size = F.coalesce(F.regexp_count(text_col, F.lit(WORD)), F.lit(0)).cast("bigint")
    draw = (F.shiftrightunsigned(F.xxhash64(id_col, text_col, F.lit(seed)), 11) + 0.5) / float(1 << 53)
    key = F.coalesce(F.concat(F.lit("="), F.col(source_col).cast("string")), F.lit(""))
    row = F.struct(key.alias("key"), size.alias("size"), draw.alias("draw"))
    rows = staged(docs.select(F.col(source_col).alias("source"), row.alias("row")).select("source", "row.*"), "sizes")
    targets = source_targets(rows.groupBy("key", "source").agg(F.sum("size").alias("source_size")), weights, share, most)
    plans = staged(_with_factors(targets, rows, most), "targets")
    # Documents stay where they are unless sources are very many: one source may have most of them.
    sent = F.broadcast if plans.count() <= FEW_SOURCES else lambda df: df
    plans = staged(plans.join(_cuts(rows, plans, most, sent), "key", "left"), "cuts")

    mine, plan = unused(docs, "_row"), unused(docs, "_plan")
    expected = _copies(F.col(f"{mine}.size"), F.col(f"{plan}.factor"), most)
    chance = expected - F.floor(expected)
    extra = (chance > 0) & (_rank(F.col(f"{mine}.draw"), chance) < F.coalesce(f"{plan}.cut", F.lit(1.0)))
    return (
        docs.withColumn(mine, row)
        .join(sent(plans.select(F.struct("*").alias(plan))), F.col(f"{mine}.key") == F.col(f"{plan}.key"))
        .select(*others(docs, MIXED), f"{mine}.size", f"{plan}.source_size", f"{plan}.target",
                (F.floor(expected) + extra.cast("int")).cast("int").alias("copies"))
    )


def _rank(draw: Column, chance: Column) -> Column:
    """Random odds divided by inclusion odds, as a share of one: the order stays, and the range is bounded."""
    odds = draw * (1 - chance)
    return odds / (odds + (1 - draw) * chance)


def _cuts(rows: DataFrame, plans: DataFrame, most: int, sent: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Per source, the rank from which its documents are left out (``cut``); none if all of its sample is wanted."""
    expected = _copies(F.col("size"), F.col("factor"), most)
    ranked = rows.join(sent(plans.select("key", "factor", "target")), "key").select(
        "key", "size", "target", F.floor(expected).alias("sure"), (expected - F.floor(expected)).alias("chance"), "draw")
    sure = ranked.groupBy("key", "target").agg(F.sum(F.col("sure") * F.col("size")).alias("sure"))
    ranked = ranked.where("chance > 0").select("key", "size", _rank(F.col("draw"), F.col("chance")).alias("rank"))
    found = sure.select("key", (F.col("target") - F.col("sure")).alias("wanted"), F.lit(0).cast("bigint").alias("at"), F.lit(0).cast("bigint").alias("before"))
    by_rank = lambda order: Window.partitionBy("key").orderBy(order)
    inside = lambda n: ranked.withColumn("at", F.floor(F.col("rank") * STEPS**n)).join(sent(found), ["key", "at"])
    for n in range(NARROWED):
        steps = inside(n).groupBy("key", "wanted", "before", F.floor(F.col("rank") * STEPS ** (n + 1)).alias("at")).agg(F.sum("size").alias("words"))
        before = F.col("before") + F.sum("words").over(by_rank("at")) - F.col("words")
        found = steps.withColumn("before", before).where("before < wanted and wanted <= before + words").select(*found.columns)
    # The document that crosses the target is taken if over half of it is wanted.
    middle = F.col("before") + F.sum("size").over(by_rank("rank")) - F.col("size") / 2
    return inside(NARROWED).withColumn("out", middle > F.col("wanted")).groupBy("key").agg(
        F.coalesce(F.min(F.when(F.col("out"), F.col("rank"))), (F.max("at") + 1) / STEPS**NARROWED).alias("cut"))
