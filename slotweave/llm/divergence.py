"""How the word use of each source diverges from that of the other sources of its language.

Every two sources of a language are compared over every term that the language keeps.
This is a cube with two axes of sources and one of terms.  It is cut into cells: a task
owns one block of sources, another one and one block of terms.  It gets the slices of
term shares that it needs and sums the divergence of each pair.  Partial sums are then
added along the term axis.

All arithmetic is exact: shares are whole parts of a thousand million.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slotweave.llm.staging import staged

SCALE = 1_000_000_000
MIN_DOCUMENTS = 3
TOP_TERMS = 200
# Sources and terms on the sides of a cell.
SOURCES = 64
TERMS = 4096
# Distinct terms of documents that a task counts before it passes them on.
COUNTED = 200_000

#: Terms are runs of ASCII letters and all characters beyond ASCII, in lower case.
_TERMS = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or 97 <= c <= 122 else 32 for c in range(256))


def term_counts(docs: DataFrame) -> DataFrame:
    """Occurrences (``n``) and documents of every term, from (lang, source, text) to (lang, source, term).

    Each task counts before rows are shuffled.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: dict[tuple[str, str], tuple[Counter, Counter]] = {}

        def rows() -> Iterator[pd.DataFrame]:
            for (lang, source), (uses, documents) in found.items():
                if uses:
                    yield pd.DataFrame({"lang": lang, "source": source, "term": [t.decode() for t in uses], "n": uses.values(),
                                        "documents": [documents[t] for t in uses]})
            found.clear()

        for batch in batches:
            for lang, source, text in zip(batch["lang"], batch["source"], batch["text"]):
                terms = text.encode().translate(_TERMS).split()
                uses, documents = found.setdefault((lang, source), (Counter(), Counter()))
                uses.update(terms)
                documents.update(set(terms))
            if sum(len(uses) for uses, _ in found.values()) > COUNTED:
                yield from rows()
        yield from rows()

    kind = "lang string, source string, term string, n bigint, documents bigint"
    return docs.mapInPandas(count, kind).groupBy("lang", "source", "term").agg(
        F.sum("n").alias("n"), F.sum("documents").alias("documents"))


def _share(n: str, total: str) -> Column:
    """1 + floor(SCALE * (n + 1) / (total + terms)), exact for counts of any size."""
    return F.expr(f"1 + ({SCALE} * cast({n} + 1 AS decimal(20, 0))) div cast({total} + terms AS decimal(20, 0))")


def _divergence(share, other):
    """Squared difference relative to the other share, rounded down."""
    return (share - other) ** 2 // other


def _cell(rows: pd.DataFrame) -> pd.DataFrame:
    """Partial divergences of the pairs of sources that meet in one cell.

    A row without a term gives the share of all terms that its source never uses.
    """
    default = rows[rows["term"].isna()].sort_values("source")
    used = rows[rows["term"].notna()]
    terms, names = pd.factorize(used["term"])
    sources, width = default["source"].to_numpy(), int(rows["width"].iat[0])
    # Terms that no source of the cell uses have the default shares, and count as often as they occur.
    shares = np.repeat(default["share"].to_numpy()[:, None], len(names) + 1, axis=1)
    shares[np.searchsorted(sources, used["source"].to_numpy()), terms] = used["share"]
    times = np.r_[np.ones(len(names), np.int64), width - len(names)]
    ends = [np.flatnonzero(default["block"] == rows[side].iat[0]) for side in ("left", "right")]
    # Two blocks are compared both ways, a block with itself once.
    ways = [ends] if rows["left"].iat[0] == rows["right"].iat[0] else [ends, ends[::-1]]
    found = [(np.full(len(b), a), b, _divergence(shares[a], shares[b]) @ times) for some, b in ways for a in some]
    one, other, value = (np.concatenate([np.empty(0, np.int64), *x]) for x in (zip(*found) if found else ((), (), ())))
    return pd.DataFrame({"lang": np.full(len(one), rows["lang"].iat[0], object), "source": sources[one], "item": sources[other], "value": value})[one != other]


def source_divergence(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", source_col: str = "source",
                      min_documents: int = MIN_DOCUMENTS, top_terms: int = TOP_TERMS) -> DataFrame:
    """Compare the term shares of every source with the other sources of its language.

    A language keeps the terms that at least ``min_documents`` of its documents hold.  A source's share of
    a term is 1 + floor(10^9 * (n + 1) / (N + V)), where n of its N uses of kept terms are this term and V
    is the number of kept terms.  A share p diverges from q by floor((p - q)^2 / q).

    Returns (lang, source, part, item, value, rank).  In part ``pair``, items are the other sources and the
    value is the divergence from them over all kept terms.  In part ``term``, items are the ``top_terms``
    terms that the source uses relatively more than its language, by their divergence.  Ranks start at 1
    for the largest value, ties go to the smaller item.

    Null texts, languages and sources are empty ones.  Sources without terms take part, and repeated rows count
    as often as they occur.  Other columns are ignored, and an empty table gives no rows.
    """
    rows = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(name)
                         for c, name in ((lang_col, "lang"), (source_col, "source"), (text_col, "text"))])
    everywhere = Window.partitionBy("lang", "term")
    used = staged(
        term_counts(rows).withColumns({"in_lang": F.sum("documents").over(everywhere), "lang_n": F.sum("n").over(everywhere)})
        .where(F.col("in_lang") >= min_documents).select("lang", "source", "term", "n", "lang_n"), "kept-terms")

    # One row per language, and one per source of a language.
    totals = used.groupBy("lang", "source").agg(F.sum("n").alias("uses"))
    sources = rows.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").fillna(0, "uses")
    langs = sources.groupBy("lang").agg(F.sum("uses").alias("lang_uses"), F.ceil(F.count("source") / SOURCES).cast("int").alias("blocks"))
    terms = used.groupBy("lang").agg(F.count_distinct("term").alias("terms"))
    langs = langs.join(terms, "lang", "left").fillna(0, "terms").withColumn("slices", F.ceil(F.col("terms") / TERMS).cast("int"))
    sources = staged(sources.join(langs, "lang").withColumn("block", F.pmod(F.xxhash64("source"), "blocks").cast("int")), "sources")

    shares = staged(used.join(sources, ["lang", "source"]).withColumns({
        "share": _share("n", "uses"), "lang_share": _share("lang_n", "lang_uses"),
        "slice": F.pmod(F.xxhash64("term"), "slices").cast("int")}), "shares")
    pairs = _pairs(shares, sources)
    more = shares.where("share > lang_share").select(
        "lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"),
        F.expr("(share - lang_share) * (share - lang_share) div lang_share").alias("value"))
    return _ranked(pairs).union(_ranked(more).where(F.col("rank") <= top_terms))


def _ranked(items: DataFrame) -> DataFrame:
    best = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return items.select("lang", "source", "part", "item", "value", F.row_number().over(best).alias("rank"))


def _pairs(shares: DataFrame, sources: DataFrame) -> DataFrame:
    """Divergence of every source from every other one of its language."""
    # How many terms each slice has, and the share of unused terms of every source in every slice.
    widths = shares.groupBy("lang", "slice").agg(F.count_distinct("term").alias("width"))
    unused = sources.withColumn("n", F.lit(-1)).where("terms > 0").select(
        "lang", "source", "block", "blocks", F.lit(None).cast("string").alias("term"),
        F.expr(f"1 + {SCALE} div (uses + terms)").alias("share"), F.explode(F.sequence(F.lit(0), F.col("slices") - 1)).alias("slice"))
    slices = shares.select(*unused.columns).union(unused).join(widths, ["lang", "slice"])
    others = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    cells = slices.withColumn("other", others).select(
        "lang", "source", "block", "term", "share", "slice", "width",
        F.least("block", "other").alias("left"), F.greatest("block", "other").alias("right"))
    partial = cells.groupBy("lang", "left", "right", "slice").applyInPandas(_cell, "lang string, source string, item string, value bigint")
    sums = partial.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    # Without any kept term, sources don't differ.
    same = sources.where("terms = 0").select("lang", "source")
    none = same.join(same.withColumnRenamed("source", "item"), "lang").where("source != item").withColumn("value", F.lit(0).cast("bigint"))
    return sums.union(none).select("lang", "source", F.lit("pair").alias("part"), "item", "value")
