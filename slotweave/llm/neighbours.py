"""Approximate nearest neighbours by cosine, from a few stable projections under a kd-tree.

Unit vectors are projected on a few random Gaussian directions.  The squared
distance of two projections, divided by that of the vectors, follows a chi-square
distribution, whatever the vectors are.  So a search takes neighbours in the order of
their projections, compares the whole vectors, and stops where a vector nearer than
the k-th found would hardly have so distant a projection.

The kd-tree's upper part cuts all vectors into cells, which tasks own.  Its lower part
is built within each cell.  A query first searches its own cell.  What it finds there
tells which other cells it must visit.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slotweave.llm.embeddings import usable
from slotweave.llm.staging import staged

# Projected dimensions, an even number.
DIMENSIONS = 8
# Chance that a search misses one of the nearest vectors.
MISSED = 0.03
# Vectors of a cell, and of a leaf within it.
CELL = 8192
LEAF = 64
MAX_DEPTH = 12
# Vectors whose medians place the cells.  They balance the cells and never leave out a vector.
SAMPLE = 1 << 15
# Vectors and queries that one task matches, and leaves that a query opens at once.
TILE = 16_384
QUERIES = 4096
STEP = 8
PLACE = ("size", "cell")


def furthest(missed: float = MISSED) -> float:
    """Squared projected distance, relative to the vectors', that only a share ``missed`` of pairs exceeds."""
    beyond = lambda x: math.exp(-x / 2) * sum((x / 2) ** i / math.factorial(i) for i in range(DIMENSIONS // 2))
    low, high = 0.0, 1000.0
    while high - low > 1e-9:
        middle = (low + high) / 2
        low, high = (middle, high) if beyond(middle) > missed else (low, middle)
    return high


def matrix(vectors: pd.Series, size: int) -> np.ndarray:
    """Vectors in double precision, each scaled by a power of two so that no square overflows."""
    x = np.array(vectors.tolist(), np.float64).reshape(len(vectors), size)
    return np.ldexp(x, -np.frexp(np.abs(x).max(axis=1, initial=0))[1][:, None])


def projections(x: np.ndarray) -> np.ndarray:
    directions = np.random.default_rng(x.shape[1]).standard_normal((x.shape[1], DIMENSIONS))
    return x / np.sqrt((x * x).sum(axis=1))[:, None] @ directions


class Cells:
    """The kd-tree's upper part: at each node a dimension and where it is cut."""

    def __init__(self, sample: np.ndarray, depth: int):
        self.depth = depth
        self.low = np.full((1, DIMENSIONS), -np.inf)
        self.high = np.full((1, DIMENSIONS), np.inf)
        self.nodes: list[tuple[np.ndarray, np.ndarray]] = []
        parts = [sample]
        for _ in range(depth):
            along = np.array([np.ptp(p, axis=0).argmax() if len(p) else 0 for p in parts])
            cut = np.array([np.median(p[:, d]) if len(p) else 0.0 for p, d in zip(parts, along)])
            self.nodes.append((along, cut))
            parts = [half for p, d, c in zip(parts, along, cut) for half in (p[p[:, d] <= c], p[p[:, d] > c])]
            # Children stand side by side: up to the cut, and beyond it.
            self.low, self.high = self.low.repeat(2, axis=0), self.high.repeat(2, axis=0)
            node = np.arange(len(along))
            self.high[2 * node, along] = np.minimum(self.high[2 * node, along], cut)
            self.low[2 * node + 1, along] = np.maximum(self.low[2 * node + 1, along], cut)

    def of(self, projected: np.ndarray) -> np.ndarray:
        """The cell of each projection."""
        cell = np.zeros(len(projected), np.int64)
        for along, cut in self.nodes:
            cell = 2 * cell + (projected[np.arange(len(cell)), along[cell]] > cut[cell])
        return cell


def _gap(low: np.ndarray, high: np.ndarray, point: np.ndarray) -> np.ndarray:
    """Squared distance of a point from each box."""
    return (np.maximum(0, np.maximum(low - point, point - high)) ** 2).sum(axis=1)


def _leaves(projected: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order of the rows by leaf of a kd-tree, and where each leaf starts."""
    done, todo = [], [np.arange(len(projected))]
    while todo:
        rows = todo.pop()
        if len(rows) <= LEAF:
            done.append(rows)
            continue
        values = projected[rows, np.ptp(projected[rows], axis=0).argmax()]
        order = np.argpartition(values, len(rows) // 2)
        todo += [rows[order[len(rows) // 2 :]], rows[order[: len(rows) // 2]]]
    return np.concatenate(done), np.cumsum([0, *map(len, done)])


def nearest_in_cell(queries: pd.DataFrame, rows: pd.DataFrame, k: int, reach: float) -> pd.DataFrame:
    """Each query's k nearest rows, of those that can be nearer than its score ``least`` if it has one."""
    size = int(queries["size"].iat[0])
    x, asked = matrix(rows["vector"], size), matrix(queries["vector"], size)
    order, starts = _leaves(projections(x))
    x, ids = x[order], rows["id"].to_numpy()[order]
    projected, norms = projections(x), np.sqrt((x * x).sum(axis=1))
    low, high = np.minimum.reduceat(projected, starts[:-1]), np.maximum.reduceat(projected, starts[:-1])
    found = []
    for query, q, p, least in zip(queries["id"], asked, projections(asked), queries["least"].to_numpy(float)):
        norm, gaps = np.sqrt((q * q).sum()), _gap(low, high, p)
        least = -np.inf if np.isnan(least) else least
        best, scores = ids[:0], np.empty(0)
        leaves = np.argsort(gaps)
        for i in range(0, len(leaves), STEP):
            limit = reach * (2 - 2 * least)
            if gaps[leaves[i]] > limit:
                break
            some = np.concatenate([np.arange(starts[j], starts[j + 1]) for j in leaves[i : i + STEP]])
            some = some[(((projected[some] - p) ** 2).sum(axis=1) <= limit) & (ids[some] != query)]
            score = (x[some] * q).sum(axis=1) / (norms[some] * norm)
            near = score >= least
            best, scores = np.concatenate([best, ids[some[near]]]), np.concatenate([scores, score[near]])
            top = np.lexsort((best, -scores))[:k]
            best, scores = best[top], scores[top]
            if len(best) == k:
                least = max(least, scores[-1])
        found.append(pd.DataFrame({"query_id": query, "id": best, "score": scores}))
    return pd.concat(found)


def _matched(index: DataFrame, visits: DataFrame, k: int, reach: float) -> DataFrame:
    """Search the cells that queries visit.  Crowded cells are cut into tiles, and many queries into batches."""
    parts = index.groupBy(*PLACE).agg(F.ceil(F.count("id") / TILE).cast("int").alias("tiles")).join(
        visits.groupBy(*PLACE).agg(F.ceil(F.count("id") / QUERIES).cast("int").alias("batches")), list(PLACE))
    deal = lambda n: F.pmod(F.xxhash64("id"), F.col(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    rows = index.join(parts, list(PLACE)).select(*PLACE, "id", "vector", deal("tiles").alias("tile"), every("batches").alias("batch"))
    asked = visits.join(parts, list(PLACE)).select(
        *PLACE, "id", "vector", "least", every("tiles").alias("tile"), deal("batches").alias("batch"))
    kind = index.schema["id"].dataType.simpleString()

    def match(some: pd.DataFrame, others: pd.DataFrame) -> pd.DataFrame:
        if some.empty or others.empty:
            return pd.DataFrame({"query_id": [], "id": [], "score": []})
        return nearest_in_cell(some, others, k, reach)

    place = (*PLACE, "tile", "batch")
    return asked.groupBy(*place).cogroup(rows.groupBy(*place)).applyInPandas(match, f"query_id {kind}, id {kind}, score double")


def nearest_vectors(vectors: DataFrame, is_query: Column, id_col: str = "vec_id", vector_col: str = "embedding",
                    k: int = 5, missed: float = MISSED) -> DataFrame:
    """About the k nearest vectors by cosine for each row where ``is_query`` holds.

    Returns (query_id, rank, id, score), nearest first, ties by smaller id.  Scores are cosines of the original
    vectors in double precision.  Each of the nearest vectors is missed with a chance of about ``missed`` at
    most.  A query never finds its own id, and with fewer than k others all are returned.

    Vectors that are null, empty or zero, or that hold null or non-finite components, and rows with a null
    id take no part.  Vectors of different lengths aren't compared.  Of equal vectors, only the k + 1 smallest
    ids can be among the nearest k, so the index holds no more of them.  Repeated rows are found once, and a
    repeated query is answered once.  Other columns are ignored; an empty table gives no rows.
    """
    rows = vectors.select(F.col(id_col).alias("id"), F.coalesce(is_query, F.lit(False)).alias("asks"), F.col(vector_col).alias("vector"))
    rows = rows.where(usable(F.col("vector")) & F.col("id").isNotNull()).withColumn("size", F.size("vector"))
    copies = Window.partitionBy("vector").orderBy("id")
    index = staged(rows.select("id", "vector", "size").dropDuplicates(["id"]).withColumn("copy", F.row_number().over(copies))
                   .where(F.col("copy") <= k + 1).drop("copy"), "vectors")
    queries = rows.where("asks").select("id", "vector", "size").dropDuplicates(["id"])
    depth = min(MAX_DEPTH, max(0, math.ceil(math.log2(max(1, index.count()) / CELL))))
    sample = index.orderBy(F.xxhash64("id")).limit(SAMPLE).toPandas() if depth else pd.DataFrame({"size": [], "vector": []})
    cells = {int(n): Cells(projections(matrix(x["vector"], int(n))), depth) for n, x in sample.groupby("size")}
    kind, vector = (index.schema[c].dataType.simpleString() for c in ("id", "vector"))

    def placed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for size, some in batch.groupby("size"):
                home = cells[size].of(projections(matrix(some["vector"], size))) if size in cells else 0
                yield some.assign(cell=home)

    def others(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """The other cells that may hold a vector nearer than the k-th of the own cell."""
        for batch in batches:
            for size, some in batch.groupby("size"):
                if size not in cells:
                    continue
                tree, limits = cells[size], reach * (2 - 2 * some["least"].fillna(-np.inf).to_numpy(float))
                for i, (p, limit) in enumerate(zip(projections(matrix(some["vector"], size)), limits)):
                    visited = np.flatnonzero(_gap(tree.low, tree.high, p) <= limit)
                    visited = visited[visited != some["cell"].iat[i]]
                    yield some.iloc[np.full(len(visited), i)].assign(cell=visited)

    reach = furthest(missed)
    place = lambda df: df.mapInPandas(placed, f"id {kind}, vector {vector}, size int, cell bigint")
    index = staged(place(index), "cells")
    queries = staged(place(queries).withColumn("least", F.lit(None).cast("double")), "queries")
    near = staged(_matched(index, queries, k, reach), "near")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    kth = near.withColumn("rank", F.row_number().over(best)).where(F.col("rank") == k).select(
        F.col("query_id").alias("id"), F.col("score").alias("least"))
    visits = staged(queries.drop("least").join(kth, "id", "left")
                    .mapInPandas(others, f"id {kind}, vector {vector}, size int, cell bigint, least double"), "visits")
    found = near.union(_matched(index, visits, k, reach)).distinct()
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "query_id", "rank", F.col("id").alias(id_col), "score")
