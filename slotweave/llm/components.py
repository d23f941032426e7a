"""Connected components of a graph given as links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotweave.llm.staging import staged


def connected_components(links: DataFrame) -> DataFrame:
    """Components of the graph whose links are ``links`` (a, b).

    Returns one row (node, component) per node with a link to another node;
    ``component`` is the component's smallest node.  Links with a null end
    and links of a node to itself are ignored.

    Every round points each link at the smallest neighbour of its ends, which
    halves the depth of the trees until only stars remain.  Minimums combine
    before they are shuffled, and the joins have one row per node on one side,
    so a node with very many links can be split over tasks.
    """
    star = staged(
        links.where(F.col("a") != F.col("b"))
        .select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).distinct(),
        "links")
    before = None
    while (now := _signature(star)) != before:
        before = now
        star = staged(_shorten(star), "links")
    return star.select("node", F.col("root").alias("component")).union(
        star.select("root", "root").distinct())


def _signature(star: DataFrame) -> tuple:
    return tuple(star.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "root")),
                          F.sum(F.xxhash64("root", "node") % 1_000_003)).first())


def _shorten(star: DataFrame) -> DataFrame:
    least = star.groupBy("node").agg(F.min("root").alias("least"))
    up = least.select(F.col("node").alias("root"), F.col("least").alias("above"))
    raised = star.join(up, "root", "left").select("node", F.coalesce("above", "root").alias("root")).distinct()
    least = raised.groupBy("node").agg(F.min("root").alias("least"))
    return (
        raised.join(least, "node").where(F.col("root") != F.col("least"))
        .select(F.col("root").alias("node"), F.col("least").alias("root"))
        .union(least).distinct()
    )
