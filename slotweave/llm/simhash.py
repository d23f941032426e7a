"""Near-duplicate documents by SimHash fingerprints.

A document's fingerprint has a bit set where over half of its shingles'
64-bit hashes have it set.  Documents whose fingerprints differ in a few bits
are linked, and linked documents form groups.

Links are found by meeting in the middle.  Every fingerprint emits all
variants within half the allowed distance, and fingerprints that share a
variant are compared.  An odd distance has no whole half.  There, one of three
groups of bits is hidden in turn: two fingerprints that differ have a group
that holds one of their differing bits, and what remains can be halved.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotweave.llm.columns import unused
from slotweave.llm.components import connected_components
from slotweave.llm.staging import staged

SEED = 42
BITS = 64
# Shingles whose bits are counted at once.
CHUNK = 1 << 16
# Buckets up to this size are compared pair by pair, larger ones from seed to seed.
SMALL_BUCKET = 16


def text_fingerprint(text: str | None, words_per_shingle: int) -> int:
    """The fingerprint of one text as an unsigned number; 0 without words."""
    # On bytes, lower() touches only A-Z and split() only ASCII white space.
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    if len(words) <= words_per_shingle:
        return xxhash.xxh64_intdigest(joined, SEED)
    sizes = np.fromiter(map(len, words), np.int64, len(words)) + 1
    ends = sizes.cumsum() - 1
    starts = ends - sizes + 1
    shingles = zip(starts[: len(words) - words_per_shingle + 1].tolist(), ends[words_per_shingle - 1 :].tolist())
    hashes = np.fromiter((xxhash.xxh64_intdigest(joined[s:e], SEED) for s, e in shingles), np.uint64,
                         len(words) - words_per_shingle + 1).astype(">u8")
    counts = sum(np.unpackbits(hashes[i : i + CHUNK].view(np.uint8)).reshape(-1, BITS).sum(0, dtype=np.int64)
                 for i in range(0, len(hashes), CHUNK))
    return int(np.packbits(2 * counts > len(hashes)).view(">u8")[0])


def fingerprint(text: Column | str, words_per_shingle: int = 3) -> Column:
    """Fingerprints of a text column as signed 64-bit numbers."""

    @F.pandas_udf("bigint")
    def fingerprints(texts: pd.Series) -> pd.Series:
        found = np.fromiter((text_fingerprint(t, words_per_shingle) for t in texts), np.uint64, len(texts))
        return pd.Series(found.view(np.int64))

    return fingerprints.asNondeterministic()(text)


def variant_masks(max_bits: int) -> list[tuple[int, int]]:
    """(bits kept, bits flipped) of every variant that a fingerprint emits."""
    if max_bits % 2:
        hidden = [range(BITS * i // 3, BITS * (i + 1) // 3) for i in range(3)]
    else:
        hidden = [range(0)]
    masks = []
    for group in hidden:
        seen = [b for b in range(BITS) if b not in group]
        keep = sum(1 << b for b in seen)
        masks += [(keep, sum(1 << b for b in flips))
                  for n in range(max_bits // 2 + 1) for flips in combinations(seen, n)]
    return masks


def fingerprint_links(fingerprints: DataFrame, max_bits: int = 3) -> DataFrame:
    """Links (a, b) between distinct ``fingerprint`` values at most ``max_bits`` apart.

    Not every linked pair is returned, but enough of them to connect all
    fingerprints that links connect.
    """
    signed = lambda x: F.lit(x - (1 << BITS) if x >> (BITS - 1) else x)
    masks = F.array(*[F.struct(signed(keep).alias("keep"), signed(flip).alias("flip"))
                      for keep, flip in variant_masks(max_bits)])
    variants = fingerprints.select("fingerprint", F.explode(masks).alias("m")).select(
        F.col("fingerprint").bitwiseAND(F.col("m.keep")).bitwiseXOR(F.col("m.flip")).alias("variant"), "fingerprint")

    def collide(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        variant = found = np.empty(0, np.int64)
        for batch in batches:
            variant = np.concatenate([variant, batch["variant"].to_numpy()])
            found = np.concatenate([found, batch["fingerprint"].to_numpy()])
            # The next batch may go on with the last variant.
            last = np.searchsorted(variant, variant[-1]) if len(variant) else 0
            yield _bucket_links(variant[:last], found[:last], max_bits)
            variant, found = variant[last:], found[last:]
        yield _bucket_links(variant, found, max_bits)

    return (variants.repartition("variant").sortWithinPartitions("variant")
            .mapInPandas(collide, "a bigint, b bigint").distinct())


def _bucket_links(variant: np.ndarray, found: np.ndarray, max_bits: int) -> pd.DataFrame:
    """Links within runs of equal ``variant``, which is sorted."""
    new = np.flatnonzero(np.r_[True, variant[1:] != variant[:-1]]) if len(variant) else np.empty(0, np.int64)
    sizes = np.diff(np.r_[new, len(variant)])
    ends = np.repeat(new + sizes, sizes)
    small = np.flatnonzero(np.repeat((sizes > 1) & (sizes <= SMALL_BUCKET), sizes))
    pairs = []
    for step in range(1, SMALL_BUCKET):
        small = small[small + step < ends[small]]
        a, b = found[small], found[small + step]
        near = np.bitwise_count(a ^ b) <= max_bits
        pairs.append((a[near], b[near]))
    for start, size in zip(new[sizes > SMALL_BUCKET], sizes[sizes > SMALL_BUCKET]):
        pairs.append(_spanning_links(np.unique(found[start : start + size]), max_bits))
    a, b = (np.concatenate(x) for x in zip(*pairs))
    return pd.DataFrame({"a": np.minimum(a, b), "b": np.maximum(a, b)})[lambda x: x.a != x.b]


def _spanning_links(found: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Fewest links that connect what is connected: each value is reached once."""
    a, b, waiting, rest = [], [], [], found
    while len(rest) or waiting:
        if not waiting:
            waiting, rest = [rest[0]], rest[1:]
        seed = waiting.pop()
        near = np.bitwise_count(rest ^ seed) <= max_bits
        reached, rest = rest[near], rest[~near]
        a += [seed] * len(reached)
        b += reached.tolist()
        waiting += list(reached)
    return np.array(a, np.int64), np.array(b, np.int64)


def _components(prints: DataFrame, row: Column, max_bits: int) -> DataFrame:
    """(fingerprint, first, component) of all fingerprints; ``first`` is the smallest ``row`` that has the fingerprint."""
    distinct = prints.groupBy("fingerprint").agg(F.min(row).alias("first"))
    groups = connected_components(fingerprint_links(distinct.select("fingerprint"), max_bits))
    return distinct.join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn(
        "component", F.coalesce("component", "fingerprint"))


def near_duplicate_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                             words_per_shingle: int = 3, max_bits: int = 3) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others.

    Returns (id, fingerprint, component_id) with one row per input row.
    ``fingerprint`` is 16 hexadecimal digits.  ``component_id`` is the smallest
    id of the group, so a document without near-duplicates has its own.

    Texts that are null, empty or white space have fingerprint 0 and are linked
    like any other.  Rows with a null id take part but name a group only if
    no other row can.  Repeated rows are returned as often as they occur.
    An empty table gives an empty result, and other columns are ignored.
    """
    prints = staged(docs.select(F.col(id_col).alias("id"), fingerprint(F.col(text_col), words_per_shingle)
                                .alias("fingerprint")), "fingerprints")
    named = _components(prints, F.col("id"), max_bits)
    smallest = named.groupBy("component").agg(F.min("first").alias("component_id"))
    ids = named.select("fingerprint", "component").join(smallest, "component").select("fingerprint", "component_id")
    return prints.join(ids, "fingerprint").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         words_per_shingle: int = 3, max_bits: int = 3) -> DataFrame:
    """Keep one document of each group of near-duplicates: the one with the smallest id.

    Columns stay as they are.  Different texts may share an id: each group keeps
    one of its own.  A row with a null id stays only if its group has no other,
    and of rows that repeat the id and text to keep, one stays.
    """
    rows = staged(docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_hash"),
                              fingerprint(F.col(text_col), words_per_shingle).alias("fingerprint")), "fingerprints")
    row = F.struct(F.col("id").isNull().alias("unnamed"), "id", "text_hash")
    kept = staged(_components(rows, row, max_bits).groupBy("component").agg(F.min("first").alias("first"))
                  .select("first.id", "first.text_hash"), "kept")
    # Both sides are shuffled at any size, so the plan for a small table is the one for a large table.
    same = lambda id_, text_hash: id_.eqNullSafe(kept["id"]) & (text_hash == kept["text_hash"])
    found = docs.join(kept.hint("merge"), same(docs[id_col], F.xxhash64(docs[text_col])), "left_semi")
    copies = rows.join(kept.hint("merge"), same(rows["id"], rows["text_hash"]), "left_semi").groupBy("id", "text_hash").count()
    if not copies.where("count > 1").isEmpty():
        text_hash = unused(docs, "_text_hash")
        found = found.withColumn(text_hash, F.xxhash64(text_col)).dropDuplicates([id_col, text_hash]).drop(text_hash)
    return found
