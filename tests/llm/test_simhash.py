"""SimHash groups against fingerprints computed bit by bit and all pairs compared."""

import random
import re

import numpy as np
import pytest
import xxhash

from slotweave.llm.components import connected_components
from slotweave.llm.simhash import (
    drop_near_duplicates, fingerprint_links, near_duplicate_documents, text_fingerprint)

SCHEMA = "doc_id bigint, text string, fingerprint int, component_id string"


def slow_fingerprint(text, n=3):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    if not words:
        return 0
    shingles = [" ".join(words[i : i + n]) for i in range(max(1, len(words) - n + 1))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def grouped(values, max_bits):
    """Smallest position that each position reaches."""
    root = list(range(len(values)))
    for _ in values:
        for i, a in enumerate(values):
            for j, b in enumerate(values[:i]):
                if (a ^ b).bit_count() <= max_bits:
                    root[i] = root[j] = min(root[i], root[j])
    return root


def texts():
    """Word salads with near copies, and odd texts; all made up for the test."""
    rng = random.Random(4)
    found = []
    for _ in range(12):
        words = [rng.choice("alpha Beta gamma delta épsilon zeta eta theta".split()) + str(rng.randrange(50)) for _ in range(200)]
        found.append(" ".join(words))
        for _ in range(3):
            words[rng.randrange(200)] = "changed"
            found.append("\t".join(words))
    return [*found, None, "", " \n", "one", "ONE", "one two", "a b c d", "x " * 50_000, found[0]]


def test_fingerprints_match_the_definition():
    for text in texts():
        assert text_fingerprint(text, 3) == slow_fingerprint(text)
    assert text_fingerprint("a b c", 1) == slow_fingerprint("a b c", 1)


def test_groups_match_all_pairs(spark):
    rows = [(i * 3, t, i, None) for i, t in enumerate(texts())]
    got = near_duplicate_documents(spark.createDataFrame(rows, SCHEMA)).collect()
    prints = [slow_fingerprint(t) for _, t, *_ in rows]
    want = {(3 * i, f"{p:016x}", 3 * r) for i, (p, r) in enumerate(zip(prints, grouped(prints, 3)))}
    assert {tuple(r) for r in got} == want and len(got) == len(rows)
    assert len({w[2] for w in want}) < len(want) - 5


def test_one_document_of_each_group_stays(spark):
    docs = spark.createDataFrame([(4, "a b c d", 1, "p"), (2, "A b  c d", 2, "q"), (2, "A b  c d", 2, "q"),
                                  (9, "quite another text", 3, None), (None, "a b c d", 4, None)], SCHEMA)
    assert sorted(map(tuple, drop_near_duplicates(docs).collect()), key=str) == [
        (2, "A b  c d", 2, "q"), (9, "quite another text", 3, None)]
    assert drop_near_duplicates(docs.limit(0)).collect() == []


def test_texts_that_share_an_id_each_stay(spark):
    rows = [(5, "one text of its own", 1, None), (5, "quite another text", 2, None), (7, "quite another text", 3, None),
            (None, "a b c d", 4, None), (None, "A b c d", 4, None), (None, "e f g h", 5, None)]
    got = [(r.doc_id, r.text.lower()) for r in drop_near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()]
    assert sorted(got, key=str) == [(5, "one text of its own"), (5, "quite another text"), (None, "a b c d"), (None, "e f g h")]


@pytest.mark.parametrize("max_bits", [1, 2, 3])
def test_links_connect_all_close_fingerprints(spark, max_bits):
    rng = np.random.default_rng(max_bits)
    values = {int(x) for x in rng.integers(-(2**63), 2**63 - 1, 20)}
    for x in list(values):
        for _ in range(12):
            for b in rng.integers(0, 64, rng.integers(1, 5)):
                x ^= 1 << int(b) if b < 63 else 0
            values.add(x)
    values = sorted(values)
    # A crowded bucket: all values within one bit of the first.
    values += sorted({values[0] ^ (1 << b) for b in range(62)} - set(values))
    links = fingerprint_links(spark.createDataFrame([(v,) for v in values], "fingerprint bigint"), max_bits).collect()
    assert all((a ^ b).bit_count() <= max_bits if a ^ b >= 0 else ((a ^ b) & (2**64 - 1)).bit_count() <= max_bits for a, b in links)
    groups = {r.node: r.component for r in connected_components(
        spark.createDataFrame(links or [(1, 1)], "a bigint, b bigint")).collect()}
    unsigned = [v & (2**64 - 1) for v in values]
    root = grouped(unsigned, max_bits)
    named = {}
    for v, r in zip(values, root):
        assert named.setdefault(r, groups.get(v, v)) == groups.get(v, v)
    assert len(set(named.values())) == len(named)


def test_components_of_long_chains(spark):
    links = [(i, i + 1) for i in range(200)] + [(500, 7), (300, 301), (300, 300), (None, 4)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert got == {**dict.fromkeys([*range(201), 500], 0), 300: 300, 301: 300}
