"""Exact top-k search by inner product with block-at-a-time pruning.

Vectors become whole numbers, and each dimension acts as a term with a weight.
Documents with similar directions stand together in blocks, which keep each term's
largest and smallest weight.  Summed over a query's terms, these bound the score of any document in
the block.  A query takes blocks in order of their bounds and scores their rows
until the next bound is below its k-th score.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Documents of a block, and blocks that a query scores at once.
BLOCK = 64
STEP = 16
# Documents and queries that one task matches.
DOCUMENTS = 8192
QUERIES = 1024


def whole_numbers(vector: Column, scale: int) -> Column:
    """floor(scale * x) of every component in double precision; null if one is null or not finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return F.when(finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def _matrix(rows: pd.Series, width: int) -> np.ndarray:
    """Rows of whole numbers; missing components are zero."""
    out = np.zeros((len(rows), width))
    for i, row in enumerate(rows):
        out[i, : len(row)] = row
    return out


def _similar_together(forward: np.ndarray) -> np.ndarray:
    """An order in which the documents of each block point in similar directions.

    Documents are halved along the direction in which they differ most, until a block is left.
    """
    open_, done = [np.arange(len(forward))], []
    while open_:
        rows = open_.pop()
        if len(rows) <= BLOCK:
            done.append(rows)
            continue
        apart = forward[rows] - forward[rows].mean(axis=0)
        widest = apart[np.abs(apart).sum(axis=1).argmax()]
        for _ in range(4):
            widest = apart.T @ (apart @ (widest / (np.linalg.norm(widest) or 1)))
        order = np.argsort(apart @ widest, kind="stable")
        # All blocks but the last are full.
        half = -(-len(rows) // BLOCK) // 2 * BLOCK
        open_ += [rows[order[half:]], rows[order[:half]]]
    return np.concatenate(done)


class Blocks:
    """Documents in blocks, with each term's largest and smallest weight in a block."""

    def __init__(self, ids: np.ndarray, forward: np.ndarray):
        order = _similar_together(forward)
        self.ids, self.forward = ids[order], forward[order]
        self.starts = np.arange(0, len(ids), BLOCK)
        self.most, self.least = np.maximum.reduceat(self.forward, self.starts), np.minimum.reduceat(self.forward, self.starts)

    def bounds(self, asked: np.ndarray) -> np.ndarray:
        """What no document of a block can exceed, for each query."""
        return np.maximum(asked, 0) @ self.most.T + np.minimum(asked, 0) @ self.least.T

    def best(self, query: object, weights: np.ndarray, bound: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, int]:
        """A query's k best documents other than itself, their scores, and how many blocks were scored."""
        blocks, scored = np.argsort(-bound), 0
        best, scores = np.empty(0, self.ids.dtype), np.empty(0, self.forward.dtype)
        for i in range(0, len(blocks), STEP):
            some = blocks[i : i + STEP]
            if len(best) == k:
                some = some[bound[some] >= scores[-1]]
                if not len(some):
                    break
            scored += len(some)
            rows = (self.starts[some][:, None] + np.arange(BLOCK)).ravel()
            rows = rows[rows < len(self.ids)]
            rows = rows[self.ids[rows] != query]
            score = self.forward[rows] @ weights
            if len(best) == k:
                keep = score >= scores[-1]
                rows, score = rows[keep], score[keep]
            elif len(rows) > k:
                keep = score >= np.partition(score, -k)[-k]
                rows, score = rows[keep], score[keep]
            best, scores = np.concatenate([best, self.ids[rows]]), np.concatenate([scores, score])
            top = np.lexsort((best, -scores))[:k]
            best, scores = best[top], scores[top]
        return best, scores, scored


def best_matches(queries: pd.DataFrame, docs: pd.DataFrame, k: int) -> pd.DataFrame:
    """Each query's k best documents other than itself, ties to smaller ids."""
    width = max(docs["weights"].map(len).max(), queries["weights"].map(len).max())
    forward, asked = _matrix(docs["weights"], width), _matrix(queries["weights"], width)
    if np.abs(forward).max(initial=0) * np.abs(asked).max(initial=0) * width >= 2**53:
        forward, asked = forward.astype(np.int64), asked.astype(np.int64)
    blocks, found = Blocks(docs["id"].to_numpy(), forward), []
    for query, weights, bound in zip(queries["id"], asked, blocks.bounds(asked)):
        best, scores, _ = blocks.best(query, weights, bound, k)
        found.append(pd.DataFrame({"query_id": query, "id": best, "score": scores.astype(np.int64)}))
    return pd.concat(found)


def top_products(vectors: DataFrame, is_query: Column, id_col: str = "vec_id", vector_col: str = "embedding",
                 k: int = 20, scale: int = 64) -> DataFrame:
    """The k vectors with the highest inner product for each row where ``is_query`` holds.

    Returns (query_id, rank, id, score).  Scores are exact inner products of
    ``floor(scale * x)``; ties go to smaller ids, and a query never finds its own
    id.  With fewer than k others, all are returned.

    Vectors that are null or hold null or non-finite components, and rows with a
    null id, take no part.  Components that a shorter vector lacks count as zero.
    Repeated rows are found as often as they occur, and a repeated query is
    answered once.  Other columns are ignored; an empty table gives no rows.
    """
    rows = vectors.select(F.col(id_col).alias("id"), is_query.alias("asks"),
                          whole_numbers(F.col(vector_col), scale).alias("weights"))
    rows = rows.where(F.col("weights").isNotNull() & F.col("id").isNotNull())
    asked = rows.where("asks").select("id", "weights").dropDuplicates(["id"])
    n_docs, n_queries = rows.count(), asked.count()
    shards, batches = -(-n_docs // DOCUMENTS) or 1, -(-n_queries // QUERIES) or 1
    deal = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    docs = rows.select("id", "weights", deal(shards).alias("shard"), every(batches).alias("batch"))
    queries = asked.select("id", "weights", every(shards).alias("shard"), deal(batches).alias("batch"))
    kind = rows.schema["id"].dataType.simpleString()

    def match(some: pd.DataFrame, others: pd.DataFrame) -> pd.DataFrame:
        if some.empty or others.empty:
            return pd.DataFrame({"query_id": [], "id": [], "score": []})
        return best_matches(some, others, k)

    found = (queries.groupBy("batch", "shard").cogroup(docs.groupBy("batch", "shard"))
             .applyInPandas(match, f"query_id {kind}, id {kind}, score bigint"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "query_id", "rank", F.col("id").alias(id_col), "score")
