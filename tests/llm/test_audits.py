"""Audits of sources and filters, and the neighbour search, against slow, plain versions.

Texts, labels and vectors are made up for the tests.
"""

import random
import re
from collections import Counter, defaultdict
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from slotweave.llm import divergence, neighbours
from slotweave.llm.divergence import source_divergence
from slotweave.llm.filter_audit import failed_filters, filter_interactions
from slotweave.llm.neighbours import nearest_vectors

# Columns beyond the ones needed, with names that results and steps between have too.
EXTRA = "Mask int, `meta.url` string, item string, value int, N int"
NO_EXTRA = (None,) * 5
ODD = [None, "", " \n\t", "AB CD", "é中 Éa\u0085b", "x # y", "long " * 30_000]


def fails(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return [len(words) < 200, 100 * len(set(words)) < 50 * len(words), 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
            bool(re.search(r"[#$%&*|]", text))]


def test_filters_in_every_order(spark):
    rng = random.Random(4)
    words = ["alpha", "Beta", "gamma.", "DELTA", "e|f", *map(str, range(400))]
    texts = [*ODD, *[" ".join(rng.choices(words, k=rng.choice([150, 250, 900]))) for _ in range(40)]] * 2
    docs = [(i, t, rng.choice(["a", "b", None, ""])) for i, t in enumerate(texts)]
    labels = [(i, rng.choice([0, 1, None]), rng.choice([0, 1])) for i in range(0, 90, 2)] + [(None, 1, 1), (0, 1, 1)]
    got = filter_interactions(
        spark.createDataFrame([(*d, *NO_EXTRA) for d in docs], f"doc_id bigint, text string, source string, {EXTRA}"),
        spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int"), failed_filters(F.col("text"))).collect()
    marks = defaultdict(lambda: [0, 0])
    for i, *values in labels:
        marks[i] = [max(a, b or 0) for a, b in zip(marks[i], values)]
    rows = [(s or "", {c for c, x in zip("ABCDE", [*fails(t or ""), (t or "") in [x or "" for x in texts[:i]]]) if x}, *marks[i]) for i, t, s in docs]
    want = {}
    for part in ("a", "b", ""):
        mine = [r for r in rows if r[0] == part]
        shapley = Counter()
        for order in permutations("ABCDE"):
            for step, x in enumerate(order):
                before = set(order[:step])
                removed = [r for r in mine if x in r[1] and not r[1] & before]
                shapley[x] += len(removed)
                want[part, "".join(order), step + 1] = [
                    sum(not r[1] & {x, *before} for r in mine), len(removed), sum(x in r[1] and bool(r[1] & before) for r in mine),
                    sum(r[1] == {x} for r in mine), sum(r[2] for r in removed), sum(r[3] for r in removed), x]
        for key in (k for k in want if k[0] == part):
            want[key][-1] = shapley[want[key][-1]]
    assert {tuple(r[:3]): list(r[3:]) for r in got} == want and len(got) == 3 * 120 * 5


def test_filters_of_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string, source string")
    labels = spark.createDataFrame([], "doc_id bigint, quality int, toxic int")
    assert filter_interactions(docs, labels, failed_filters(F.col("text"))).collect() == []


def diverging(rows, top):
    """Pairs and terms of (lang, source, text) rows by plain loops."""
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    held, uses, out = defaultdict(Counter), defaultdict(Counter), set()
    for lang, source, text in rows:
        terms = [t.translate(lower) for t in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        held[lang or ""].update(set(terms))
        uses[lang or "", source or ""].update(terms)
    ranked = lambda items: enumerate(sorted(items, key=lambda x: (-x[1], x[0].encode())), 1)
    for lang, documents in held.items():
        kept = [t for t, n in documents.items() if n >= 3]
        mine = {s: c for (g, s), c in uses.items() if g == lang}
        shares = lambda c: [1 + 10**9 * (c[t] + 1) // (sum(c[t] for t in kept) + len(kept)) for t in kept]
        whole = shares(sum(mine.values(), Counter()))
        far = lambda p, q: (p - q) ** 2 // q
        for source, counts in mine.items():
            own = shares(counts)
            pairs = [(s, sum(map(far, own, shares(c)))) for s, c in mine.items() if s != source]
            terms = [(t, far(p, q)) for t, p, q in zip(kept, own, whole) if counts[t] and p > q]
            out |= {(lang, source, "pair", item, value, rank) for rank, (item, value) in ranked(pairs)}
            out |= {(lang, source, "term", item, value, rank) for rank, (item, value) in ranked(terms) if rank <= top}
    return out


@pytest.mark.parametrize("sources, terms, counted", [(64, 4096, 200_000), (2, 8, 10)])
def test_divergence_of_sources(spark, monkeypatch, sources, terms, counted):
    for name, value in (("SOURCES", sources), ("TERMS", terms), ("COUNTED", counted)):
        monkeypatch.setattr(divergence, name, value)
    rng = random.Random(5)
    words = "the The house RIVER été Été été中 don't a1b stone-wall x y z".split()
    rows = [(rng.choice(["en", "de", None]), f"s{rng.randrange(7)}", " ".join(rng.choices(words, k=rng.randrange(9)))) for _ in range(150)]
    rows += [("en", None, t) for t in ODD] + [("fr", "s1", "rare"), ("fr", "s2", None), ("it", "alone", "x")] + [rows[0]] * 30
    docs = spark.createDataFrame([(*r, *NO_EXTRA) for r in rows], f"lang string, source string, text string, {EXTRA}")
    got = source_divergence(docs, top_terms=5).collect()
    assert {tuple(r) for r in got} == diverging(rows, 5) and len(got) == len(diverging(rows, 5))
    assert source_divergence(docs.limit(0)).collect() == []


@pytest.mark.parametrize("cell, tile, queries", [(8192, 16_384, 4096), (100, 60, 10)])
def test_nearest_vectors_are_found(spark, monkeypatch, cell, tile, queries):
    for name, value in (("CELL", cell), ("TILE", tile), ("QUERIES", queries)):
        monkeypatch.setattr(neighbours, name, value)
    rng = np.random.default_rng(6)
    x = rng.standard_normal((1500, 24)) + 2 * rng.standard_normal((12, 24))[rng.integers(0, 12, 1500)]
    x[200:700] = x[200]
    rows = [(i, v.tolist(), None, None) for i, v in enumerate(x)]
    odd = [None, [], [0.0] * 24, [float("nan")] * 24, [None] * 24, [float("inf")] * 24, x[3].tolist()[:5], (x[5] * 1e200).tolist()]
    rows += [(1600 + 10 * i, v, None, None) for i, v in enumerate(odd)] + [(None, rows[0][1], None, None), rows[10]]
    df = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, Rank int, score string")
    got = defaultdict(list)
    for r in nearest_vectors(df, F.col("vec_id") % 10 == 0).collect():
        got[r.query_id].append((r["rank"], r.vec_id, r.score))
    # The last odd vector has the direction of another one, so it is found like it.
    whole = {**dict(enumerate(x)), 1670: x[5]}
    ids, unit = np.array(list(whole)), np.array([v / np.linalg.norm(v) for v in whole.values()])
    assert set(got) == {i for i in whole if i % 10 == 0}
    right = 0
    for query, found in got.items():
        cosines = np.round(unit @ unit[ids == query][0], 12)
        cosines[ids == query] = -2
        best = ids[np.lexsort((ids, -cosines))[:5]]
        found = sorted(found)
        assert [rank for rank, *_ in found] == [1, 2, 3, 4, 5]
        assert all(abs(score - cosines[ids == i][0]) < 1e-9 for _, i, score in found)
        if 200 <= query < 700:
            assert [i for _, i, _ in found] == best.tolist()
        right += len(set(best) & {i for _, i, _ in found})
    assert right >= 0.95 * 5 * len(got)


def test_neighbours_of_few_vectors(spark):
    df = spark.createDataFrame([(50, [1.0, 0.0]), (51, [1.0, 1.0]), (100, [1.0])], "vec_id bigint, embedding array<double>")
    got = nearest_vectors(df, F.col("vec_id") % 50 == 0).collect()
    assert [(r.query_id, r["rank"], r.vec_id) for r in got] == [(50, 1, 51)] and got[0].score == pytest.approx(0.5**0.5)
    assert nearest_vectors(df.limit(0), F.col("vec_id") % 50 == 0).collect() == []
