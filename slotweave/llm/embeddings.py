"""Near-duplicate embeddings: all pairs above a cosine threshold, found by a subspace range join.

Unit vectors with cosine c are sqrt(2 - 2c) apart.  After a rotation that
spreads distance evenly, the vectors are split into blocks of few dimensions,
each with a share of the squared distance in proportion to its dimensions.  Two
vectors within the whole budget are within the share of at least one block.  So
each block is joined by range on its own, and the pairs found are checked with
all dimensions.

For the range join, each block is cut into cells.  A vector is placed in its
own cell and also visits every higher cell that its range reaches.  A sample tells
how many cuts cost the least work.  If ranges reach most cells, as with evenly spread
vectors of many dimensions, that is none, and all blocks are compared in one place.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotweave.llm.components import connected_components
from slotweave.llm.staging import staged

BLOCKS = 4
# Rows of a cell that one task compares with each other or with as many others.
TILE = 4096
MAX_CUTS = 10
# Sending a row to a task costs about as much as comparing this many pairs in a block.
ROW_COST = 1000
# The block of vectors that are compared in all blocks at once.
ALL_BLOCKS = -1
# Vectors whose medians place the cuts.  They balance the cells and never change the result.
SAMPLE = 4096
# Rounding allowance of squared distances.
SLACK = 1e-9
PLACE = ("label", "size", "block", "cell")


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: not null, no null or non-finite component, not zero."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf")))
    return F.coalesce(F.forall(vector, finite) & F.exists(vector, lambda x: x != 0), F.lit(False))


@lru_cache(maxsize=8)
def rotation(size: int) -> np.ndarray:
    """A fixed random rotation of vectors of this size."""
    q, r = np.linalg.qr(np.random.default_rng(size).standard_normal((size, size)))
    return q * np.sign(np.diag(r))


def blocks(size: int) -> np.ndarray:
    """Where each block of dimensions starts, and the end."""
    return np.unique(np.linspace(0, size, min(BLOCKS, size) + 1).astype(int))


def directions(vectors: pd.Series, size: int) -> np.ndarray:
    """Rotated unit vectors in double precision."""
    x = np.array(vectors.tolist(), np.float64).reshape(len(vectors), size)
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True) @ rotation(size)


def _sample(classes: DataFrame) -> dict[int, np.ndarray]:
    """Directions of a bounded sample of vectors, by vector size."""
    sample = classes.orderBy(F.xxhash64("id")).limit(SAMPLE).select("vector", "size").toPandas()
    return {int(n): directions(x["vector"], int(n)) for n, x in sample.groupby("size")}


def _reached(gap: np.ndarray, share: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cells that ranges reach, given the distance to each cut: which vector, which cell, and whether it is its own."""
    n = gap.shape[1]
    own, flips = (gap > 0) @ (1 << np.arange(n)), np.arange(1 << n)
    reach = gap**2 @ (flips >> np.arange(n)[:, None] & 1) <= share
    who, flip = np.nonzero(reach & ((own[:, None] ^ flips) >= own[:, None]))
    return who, own[who] ^ flip, flip == 0


def cheapest_cuts(sample: dict[int, np.ndarray], vectors: int, budget: float) -> int:
    """The number of cuts of each block that costs the least work in a label of so many vectors.

    The sample tells how many rows each cell would get, and how many of them at home.
    """
    scale = vectors / max(1, sum(map(len, sample.values())))

    def work(cuts: int) -> float:
        total = 0.0
        for size, x in sample.items():
            edges = blocks(size)
            for start, end in zip(edges[:-1], edges[1:]):
                some = x[:, start : min(end, start + cuts)]
                _, cell, home = _reached(some - np.median(some, axis=0), budget * (end - start) / size + SLACK)
                rows, homes = np.bincount(cell) * scale, np.bincount(cell, home) * scale
                # Uncut blocks share their rows.
                sent = rows * np.maximum(1, rows / TILE) / (1 if cuts else len(edges) - 1)
                total += (homes * (rows - homes / 2)).sum() + ROW_COST * sent.sum()
        return total

    return min(range(MAX_CUTS + 1), key=work)


def _place(classes: DataFrame, budget: float, cuts: int, medians: dict[int, np.ndarray]) -> DataFrame:
    """Every vector once per block and cell that its range reaches, from its own cell upwards; once in all without cuts."""

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for size, rows in batch.groupby("size"):
                rows = rows.reset_index(drop=True)
                x = directions(rows["vector"], size)
                data = np.array([v.tobytes() for v in x], object)
                kept = rows[["id", "label", "size", "copies"]]
                if not cuts:
                    yield kept.assign(block=ALL_BLOCKS, cell=0, home=True, direction=data)
                    continue
                for block, (start, end) in enumerate(zip(blocks(size)[:-1], blocks(size)[1:])):
                    some = slice(start, min(end, start + cuts))
                    gap = x[:, some] - medians.get(size, np.zeros(size))[some]
                    who, cell, home = _reached(gap, budget * (end - start) / size + SLACK)
                    yield kept.iloc[who].assign(block=block, cell=cell, home=home, direction=data[who])

    label = classes.schema["label"].dataType.simpleString()
    return classes.mapInPandas(place, f"id bigint, label {label}, size int, copies bigint, block int, "
                                      "cell bigint, home boolean, direction binary")


def _tiled(placed: DataFrame) -> DataFrame:
    """Cut crowded cells into tiles; a row meets every tile of its cell once."""
    crowded = staged(placed.groupBy(*PLACE).count().where(F.col("count") > TILE).select(
        *PLACE, F.ceil(F.col("count") / TILE).cast("int").alias("tiles")), "crowded-cells")
    if crowded.isEmpty():
        return placed.withColumns({"tile": F.lit(0), "left": F.lit(0), "right": F.lit(0)})
    tiles = F.coalesce("tiles", F.lit(1))
    return (
        placed.join(crowded, list(PLACE), "left")
        .withColumn("tile", F.pmod(F.xxhash64("id"), tiles).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), tiles - 1)))
        .withColumns({"left": F.least("tile", "other"), "right": F.greatest("tile", "other")})
        .drop("tiles", "other")
    )


def _compare(rows: pd.DataFrame, budget: float, threshold: float) -> pd.DataFrame:
    """Links within one tile or between two: per vector, how many and the smallest id that they connect.

    A pair counts only in the first block whose share it keeps, so that no pair counts twice.
    """
    rows = rows.sort_values("id", ignore_index=True)
    size, only = int(rows["size"].iat[0]), int(rows["block"].iat[0])
    x = np.frombuffer(b"".join(rows["direction"]), np.float64).reshape(len(rows), size)
    edges = blocks(size)
    share = budget * np.diff(edges) / size + SLACK
    home, copies = rows["home"].to_numpy(), rows["copies"].to_numpy()
    left = np.flatnonzero(rows["tile"] == rows["left"].iat[0])
    within = rows["left"].iat[0] == rows["right"].iat[0]
    right = left if within else np.flatnonzero(rows["tile"] == rows["right"].iat[0])
    # Of two visitors, another cell is the home of one.
    sides = [(left[home[left]], right)] + ([] if within else [(left[~home[left]], right[home[right]])])
    found = [np.empty((2, 0), np.int64)]
    for block in range(len(share)) if only == ALL_BLOCKS else [only]:
        part = x[:, edges[block] : edges[block + 1]]
        norm = (part**2).sum(axis=1)
        for some, others in ((a[i : i + 256], b) for a, b in sides for i in range(0, len(a), 256)):
            near = norm[some, None] + norm[others] - 2 * part[some] @ part[others].T <= share[block] + SLACK
            if within:
                near &= (some[:, None] < others) | ~home[others]
            a, b = np.nonzero(near)
            for j in range(0, len(a), 1 << 15):
                p, q = some[a[j : j + (1 << 15)]], others[b[j : j + (1 << 15)]]
                spent = np.add.reduceat((x[p] - x[q]) ** 2, edges[:-1], axis=1) <= share
                linked = (spent.argmax(axis=1) == block) & spent[:, block] & (np.einsum("ij,ij->i", x[p], x[q]) >= threshold)
                found.append(np.array([p[linked], q[linked]]))
    p, q = np.concatenate(found, axis=1)
    links = np.zeros(len(rows), np.int64)
    np.add.at(links, p, copies[q])
    np.add.at(links, q, copies[p])
    root = np.arange(len(rows))
    while (root[p] != root[q]).any():
        least = np.minimum(root[p], root[q])
        np.minimum.at(root, root[p], least)
        np.minimum.at(root, root[q], least)
        np.minimum.at(root, p, least)
        np.minimum.at(root, q, least)
        root = root[root]
    some = np.flatnonzero(links)
    return pd.DataFrame({"id": rows["id"].to_numpy()[some], "links": links[some], "root": rows["id"].to_numpy()[root[some]]})


def near_duplicate_embeddings(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                              label_col: str = "label", min_cosine: float = 0.93, cuts: int | None = None) -> DataFrame:
    """Link vectors of the same label whose cosine is at least ``min_cosine``.

    Returns one row per input row: the id, ``n_links`` (other vectors linked
    directly), ``component_id`` (the smallest id reachable by links, itself
    included) and ``kept`` (whether the row's id is that id).

    Vectors that are null, empty or zero, or that hold null or non-finite
    components, link with nothing; neither do vectors without a label or of
    different lengths.  Equal vectors of a label are compared once and counted
    as often as they occur.  Ids may repeat or be null: each row has the links of
    its own vector, and a null id is never a ``component_id`` unless no row of the
    component has another.  Other columns are ignored, and an empty table gives an
    empty result.

    ``cuts`` is how often each block is cut, by default as often as costs the least work.
    It never changes the result.
    """
    rows = vectors.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"), F.col(vector_col).alias("vector"))
    whole = usable(F.col("vector")) & F.col("label").isNotNull()
    # Numbers of their own tell classes apart; they are final once the table is written.
    classes = staged(rows.where(whole).groupBy("label", "vector").agg(
        F.min("id").alias("first_id"), F.count(F.lit(1)).alias("copies")).select(
        F.monotonically_increasing_id().alias("id"), "*", F.size("vector").alias("size")), "vectors")
    budget = 2 - 2 * min_cosine
    sample = _sample(classes)
    if cuts is None:
        cuts = cheapest_cuts(sample, classes.groupBy("label").count().agg(F.max("count")).first()[0] or 0, budget)
    placed = _place(classes, budget, cuts, {size: np.median(x, axis=0) for size, x in sample.items()})
    found = staged(
        _tiled(placed).groupBy(*PLACE, "left", "right")
        .applyInPandas(lambda x: _compare(x, budget, min_cosine), "id bigint, links bigint, root bigint"), "links")
    groups = connected_components(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    linked = classes.join(groups.withColumnRenamed("node", "id"), "id", "left").withColumn("component", F.coalesce("component", "id"))
    names = linked.groupBy("component").agg(F.min("first_id").alias("component_id"))
    counted = (
        linked.join(found.groupBy("id").agg(F.sum("links").alias("links")), "id", "left").join(names, "component")
        .select("label", "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id")
    )
    alone = rows.where(~whole).select(F.col("id").alias(id_col), F.lit(0).cast("bigint").alias("n_links"),
                                      F.col("id").alias("component_id"))
    return (
        rows.where(whole).join(counted, ["label", "vector"]).select(F.col("id").alias(id_col), "n_links", "component_id")
        .union(alone)
        .withColumn("kept", F.col(id_col).eqNullSafe(F.col("component_id")))
    )
