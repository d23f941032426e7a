"""Secrets in texts, told apart by how many owners hold them.

Every text is searched for credentials.  The hash of each value is then counted
over the whole corpus by repository and by owner.  A value that many of both hold
is an example copied from documentation; one that few hold and that looks random
is a live credential.  Copies of a document say nothing of who uses a value, so
places with the same words around the value count once.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter

import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotweave.llm.columns import others, unused
from slotweave.llm.staging import staged

# Kinds in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "token")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ASSIGN_LENGTH = 12
KEYWORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
# Other long words count only if they mix letters and digits, look generated and aren't copied widely.
TOKEN = re.compile(r"[A-Za-z0-9+/_-]{20,}")
WORD = re.compile(r"\w+")
SEPARATOR = re.compile(r"[+/_-]+")
UUID = re.compile(r"(?<![0-9A-Za-z])[0-9A-Fa-f]{8}(?:-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}(?![0-9A-Za-z])")
HEX_PART = re.compile(r"(?=.*[0-9])(?=.*[a-f])[0-9a-f]+")
# Letters that often follow each first letter in words of European languages.
FOLLOWERS = (
    "abcdegilmnprstuvy baceiloru cacehiklortu dadeiou eabcdefgilmnprstuvxy faefiortu gcehilnr haeiort "
    "iabcdefglmnoprstv jae kes ladeilostuy maeilmops nacdefgikostuy oabcdfgilmnoprstuvw paeiloprstuy qu "
    "racdegikmnoprstuy sacehilopstu tacehilmoprstuwy ubcdeflmnprst vaei waehio xpst yloprs zeu"
)
WORD_PAIRS = frozenset(x[0] + y for x in FOLLOWERS.split() for y in x[1:]) | {f"{x:02}" for x in range(100)}
# Share of neighbouring characters that are no such pair, from which a text looks generated, and for its shorter parts.
ODD_PAIRS, ODD_PAIRS_PART = 0.45, 0.4
# Characters that must look generated, and how many there are at least between two separators on average.
GENERATED_LENGTH, PART_LENGTH = 16, 5
# Bits of entropy per character from which a value looks random.
RANDOM_BITS = 2.5
# A value that so many owners and so many repositories hold is an example.
EXAMPLE_OWNERS = 3
EXAMPLE_REPOSITORIES = 3
# Words on each side of a value that tell copies of a text, and the characters in which they are looked for.
WORDS_AROUND = 8
CHARACTERS_AROUND = 160
MASK = "[secret]"

SPANS = "array<struct<start: int, end: int, kind: int, value: string, random: boolean, before: bigint, after: bigint>>"


def _random(value: str) -> bool:
    counts = Counter(value)
    return -sum(n / len(value) * math.log2(n / len(value)) for n in counts.values()) >= RANDOM_BITS


def _generated(run: str) -> bool:
    """Whether a run of characters holds a generated key, not just words, numbers and UUIDs with separators.

    Paths and slugs have high entropy as a whole, so neighbouring characters are judged within each part.
    """
    parts = [p for p in SEPARATOR.split(UUID.sub("/", run).lower()) if p]
    odd = [sum(a + b not in WORD_PAIRS for a, b in zip(p, p[1:])) for p in parts]
    pairs = [len(p) - 1 for p in parts]
    if any(len(p) >= GENERATED_LENGTH and (o >= ODD_PAIRS * n or HEX_PART.fullmatch(p)) for p, o, n in zip(parts, odd, pairs)):
        return True
    # Separators also occur within keys, but seldom.
    return (sum(map(len, parts)) >= max(GENERATED_LENGTH, PART_LENGTH * len(parts)) and sum(odd) >= ODD_PAIRS * sum(pairs)
            and all(n < 3 or o >= ODD_PAIRS_PART * n for o, n in zip(odd, pairs)))


def _around(text: str, start: int, end: int) -> tuple[int, int]:
    """Hashes of the words before and after a value; a side without words has the other's."""
    before = WORD.findall(text[max(0, start - CHARACTERS_AROUND) : start].lower())[-WORDS_AROUND:]
    after = WORD.findall(text[end : end + CHARACTERS_AROUND].lower())[:WORDS_AROUND]
    left, right = (xxhash.xxh64_intdigest(" ".join(words), side) - (1 << 63) for side, words in enumerate((before, after)))
    return left if before else right, right if after else left


def candidates(text: str | None) -> list[tuple[int, int, int, str, bool, int, int]]:
    """(start, end, kind, hash of the value, whether it looks random, hashes of the words before and after), by start and kind."""
    text = text or ""
    found = [(*m.span(), 1, m[0]) for m in ACCESS.finditer(text)] if "AKIA" in text else []
    found += [(*m.span(), 2, m[0]) for m in HEX.finditer(text)]
    lower = text.lower()
    if any(k in lower for k in KEYWORDS):
        found += [(*m.span(), 0, m[2]) for m in ASSIGN.finditer(text) if len(m[2]) >= ASSIGN_LENGTH]
    # Both go from left to right, so the furthest end of what starts before a word's end tells if they overlap.
    known, at, reach = sorted(found), 0, 0
    for m in TOKEN.finditer(text):
        while at < len(known) and known[at][0] < m.end():
            reach, at = max(reach, known[at][1]), at + 1
        if reach <= m.start() and re.search("[0-9]", m[0]) and re.search("[A-Za-z]", m[0]) and _random(m[0]) and _generated(m[0]):
            found.append((*m.span(), 3, m[0]))
    return [(s, e, kind, hashlib.sha256(value.encode()).hexdigest(), _random(value), *_around(text, e - len(value), e))
            for s, e, kind, value in sorted(found, key=lambda x: (x[0], x[2]))]


def found_candidates(text: Column) -> Column:
    """:func:`candidates` of a text column, as an array of structs."""

    @F.pandas_udf(SPANS)
    def find(texts: pd.Series) -> pd.Series:
        fields = ("start", "end", "kind", "value", "random", "before", "after")
        return pd.Series([[dict(zip(fields, x)) for x in candidates(t)] for t in texts], dtype=object)

    return find.asNondeterministic()(text)


def ownership(found: DataFrame) -> DataFrame:
    """How many repositories and owners hold each value of (value, repository, owner, before, after).

    Places with the same words before the value are copies and count for one
    holder, the first in order; so do those with the same words after it.  The
    smaller count holds, so an edit on one side doesn't make a copy a new place.
    A null repository is told apart by those words.  Rows are combined before
    every shuffle, so a value that very many documents hold isn't gathered in
    one place.
    """
    sides = F.explode(F.array(*[F.struct(F.lit(i).alias("side"), F.col(c).alias("words")) for i, c in enumerate(("before", "after"))]))
    return (
        found.select("value", "owner", "repository", sides.alias("around")).groupBy("value", "around")
        .agg(F.min(F.struct("owner", "repository")).alias("holder"))
        .select("value", "around.side", "holder.owner", F.coalesce(
            F.concat(F.lit("="), "holder.repository"), F.col("around.words").cast("string")).alias("repository"))
        .groupBy("value", "side").agg(F.count_distinct("repository").alias("repositories"),
                                      F.count_distinct(F.struct("owner")).alias("owners"))
        .groupBy("value").agg(F.min("repositories").alias("repositories"), F.min("owners").alias("owners"))
    )


def scanned_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", owner_col: str = "source",
                    repository_col: str | None = None) -> DataFrame:
    """Find secrets in every text and say which are live.

    Returns one row (id, text_hash, secrets) per input row.  ``secrets`` is an
    array of structs by start and kind: ``start`` and ``end`` (code points, end
    exclusive), ``kind`` (its place in ``KINDS``), ``value`` (a SHA-256 hash),
    ``repositories`` and ``owners`` that hold the value, copies counted once, and ``live``.  Values of
    kind ``token``, which no keyword or format marks, are listed only if live.

    Without a repository column, each document is a repository.  A null owner
    counts as one owner.  A null text is an empty one, and repeated rows each get
    their secrets.  An empty table gives an empty result.
    """
    repository = F.col(repository_col or id_col).cast("string")
    rows = staged(docs.select(
        F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_hash"), F.col(owner_col).cast("string").alias("owner"),
        repository.alias("repository"), found_candidates(F.col(text_col)).alias("found"),
    ).withColumn("row", F.monotonically_increasing_id()), "secrets")
    found = rows.select("row", "repository", "owner", F.inline("found"))
    live = F.col("random") & ((F.col("owners") < EXAMPLE_OWNERS) | (F.col("repositories") < EXAMPLE_REPOSITORIES))
    spans = (
        found.join(ownership(found.select("value", "repository", "owner", "before", "after")), "value")
        .withColumn("live", live).where(F.col("live") | (F.col("kind") != KINDS.index("token")))
        .groupBy("row").agg(F.sort_array(F.collect_list(
            F.struct("start", "kind", "end", "value", "repositories", "owners", "live"))).alias("secrets"))
    )
    none = F.array().cast(spans.schema["secrets"].dataType)
    return rows.join(spans, "row", "left").select(F.col("id").alias(id_col), "text_hash", F.coalesce("secrets", none).alias("secrets"))


def span_text(secrets: Column) -> Column:
    """Spans as kind:start:end, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["end"])), ",")


def masked_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", owner_col: str = "source",
                   length_col: str | None = "n_chars") -> DataFrame:
    """Replace live secrets in the texts by ``[secret]``; examples and all else stay.

    Rows and columns stay as they are.  ``length_col``, if the table has it, is
    set to the new length of texts that changed.
    """
    live, found = F.filter("secrets", lambda s: s["live"]), unused(docs, "_live")
    spans = staged(
        scanned_secrets(docs, id_col, text_col, owner_col).select(F.col(id_col).alias("_id"), "text_hash", live.alias(found))
        .where(F.size(found) > 0).dropDuplicates(["_id", "text_hash"]), "live-secrets")
    # From the last span to the first, so that earlier places stay right; a span within the one before it is covered.
    apart = F.aggregate(found, F.filter(found, lambda s: F.lit(False)), lambda kept, s: F.when(
        (F.size(kept) == 0) | (s["start"] >= F.try_element_at(kept, F.lit(-1))["end"]), F.concat(kept, F.array(s))).otherwise(kept))
    text = F.aggregate(F.reverse(apart), F.col(text_col), lambda t, s: F.concat(
        F.substring(t, F.lit(1), s["start"]), F.lit(MASK), F.substring(t, s["end"] + 1, F.length(t))))
    changed = F.col(found).isNotNull()
    # Both sides are shuffled at any size, so the plan for a small table is the one for a large table.
    same = docs[id_col].eqNullSafe(spans["_id"]) & (F.xxhash64(docs[text_col]) == spans["text_hash"])
    out = docs.join(spans.hint("merge"), same, "left").drop(spans["_id"], spans["text_hash"])
    out = out.withColumn(text_col, F.when(changed, text).otherwise(F.col(text_col)))
    if length_col in docs.columns:
        out = out.withColumn(length_col, F.when(changed, F.length(text_col)).otherwise(F.col(length_col))
                             .cast(docs.schema[length_col].dataType))
    return out.select(*others(docs))
