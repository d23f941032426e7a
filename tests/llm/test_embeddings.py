"""Near-duplicate embeddings and top-k search against all pairs computed at once."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from slotweave.llm import embeddings
from slotweave.llm.embeddings import near_duplicate_embeddings
from slotweave.llm.top_products import Blocks, top_products

SCHEMA = "vec_id bigint, embedding array<float>, label int, n_links string"
NAN = float("nan")


def vectors(n=400, size=16, seed=5):
    """Random vectors, near copies of some, one crowded group, and odd rows; all made up for the test."""
    rng = np.random.default_rng(seed)
    x = rng.standard_normal((n, size))
    x[n // 2 :] = x[: n - n // 2] + rng.normal(0, 0.25, (n - n // 2, size))
    x[:120] = x[0] + rng.normal(0, 0.05, (120, size))
    rows = [(i, v.astype(np.float32).tolist(), i % 3, None) for i, v in enumerate(x)]
    rows += [(n, rows[7][1], rows[7][2], "x"), (n + 1, rows[7][1], rows[7][2], "x")]
    odd = [None, [], [0.0] * size, [NAN] * size, [None] * size, [float("inf")] * size, rows[3][1][:5]]
    rows += [(n + 2 + i, v, 0, None) for i, v in enumerate(odd)] + [(n + 20, rows[0][1], None, None)]
    return rows


def usable(v, size=16):
    return bool(v) and len(v) == size and all(x is not None and np.isfinite(x) for x in v) and any(v)


def all_pairs(rows, threshold):
    ok = [(i, np.array(v, float), label) for i, v, label, _ in rows if usable(v) and label is not None]
    links = {r[0]: set() for r in rows}
    for a, (i, v, label) in enumerate(ok):
        for j, w, other in ok[a + 1 :]:
            if label == other and v @ w / np.linalg.norm(v) / np.linalg.norm(w) >= threshold:
                links[i].add(j)
                links[j].add(i)
    root = {}
    for i in sorted(links):
        todo = [i] if i not in root else []
        while todo:
            j = todo.pop()
            if j not in root:
                root[j] = i
                todo += links[j]
    return {(i, len(links[i]), root[i], root[i] == i) for i in links}


@pytest.mark.parametrize("cuts, tile", [(None, 4096), (0, 32), (4, 4096), (4, 32)])
def test_links_match_all_pairs(spark, monkeypatch, cuts, tile):
    monkeypatch.setattr(embeddings, "TILE", tile)
    rows = vectors()
    got = near_duplicate_embeddings(spark.createDataFrame(rows, SCHEMA), min_cosine=0.93, cuts=cuts).collect()
    want = all_pairs(rows, 0.93)
    assert len(got) == len(rows) and any(n > 20 for _, n, *_ in want)
    assert {tuple(r) for r in got} == want


def test_repeated_and_missing_ids(spark):
    """Each row has the links of its own vector."""
    a, near_a, b, near_b = [1.0, 0.0], [1.0, 0.1], [0.0, 1.0], [0.1, 1.0]
    rows = [(5, a, 1, None), (None, near_a, 1, None), (5, b, 1, None), (3, near_b, 1, None), (9, b, 1, None), (None, a, 2, None)]
    got = near_duplicate_embeddings(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(map(tuple, got), key=str) == sorted(
        [(5, 1, 5, True), (None, 1, 5, False), (5, 2, 3, False), (3, 2, 3, True), (9, 2, 3, False), (None, 0, None, True)], key=str)


@pytest.mark.parametrize("size, cut", [(4, True), (64, False)])
def test_blocks_are_cut_where_ranges_reach_few_cells(size, cut):
    x = np.random.default_rng(1).standard_normal((2000, size))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    assert (embeddings.cheapest_cuts({size: x}, 1_000_000, 0.14) > 0) == cut


def test_no_vectors(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert near_duplicate_embeddings(empty).collect() == []
    assert top_products(empty, F.col("vec_id") % 5 == 0).collect() == []


def test_top_products_match_all_scores(spark):
    rows = [r for r in vectors() if r[1] is None or len(r[1]) in (0, 16)]
    got = top_products(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 5 == 0, k=7).collect()
    ok = [(i, np.floor(64 * np.array(v, float)).astype(int)) for i, v, *_ in rows
          if v is not None and all(x is not None and np.isfinite(x) for x in v)]
    whole = {i: v if len(v) else np.zeros(16, int) for i, v in ok}
    want = set()
    for q in (i for i in whole if i % 5 == 0):
        best = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:7]
        want |= {(q, rank, i, -score) for rank, (score, i) in enumerate(best, 1)}
    assert {tuple(r) for r in got} == want and len(got) == len(want)


def test_search_skips_blocks_of_other_directions():
    rng = np.random.default_rng(4)
    centres = rng.normal(0, 64, (40, 32))
    docs = np.floor(centres[rng.integers(0, 40, 6000)] + rng.normal(0, 8, (6000, 32)))
    blocks = Blocks(np.arange(6000), docs)
    assert sorted(blocks.ids) == list(range(6000))
    scored = []
    for i, bound in zip(range(0, 6000, 60), blocks.bounds(docs[::60])):
        best, scores, n = blocks.best(i, docs[i], bound, 20)
        want = sorted((-s, j) for j, s in enumerate(docs @ docs[i]) if j != i)[:20]
        assert [(-s, j) for s, j in zip(scores, best)] == want
        scored.append(n)
    assert np.mean(scored) < 0.25 * len(blocks.starts)
