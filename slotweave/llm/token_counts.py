"""Token counts of documents that are kept up to date through edits.

A document is kept as segments of pre-tokens with their token counts.  A segment
tree over them holds sums of characters and tokens.  An edit finds its segments
by the sums, encodes again only what it touches and the context that can change
how pre-tokens are split, and updates the sums above.
"""

from __future__ import annotations

import base64
from collections.abc import Iterable
from functools import lru_cache
from pathlib import Path

import numpy as np
import pandas as pd
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_PRE_TOKEN = regex.compile(PATTERN)
# Pre-tokens of a new segment.
SEGMENT = 64
# Characters from the end of a pre-token on that can decide where it ends.
CONTEXT = 3
# Characters from which a segment is cut again.
LONG = 4096
INDEX = "array<struct<text: string, tokens: int>>"


class TokenTree:
    """A text's segments under a tree of sums; node 1 is the root, and node i has the children 2i and 2i + 1."""

    def __init__(self, segments: Iterable[tuple[str, int]], encoding: tiktoken.Encoding):
        self.encoding = encoding
        segments = list(segments)
        self.leaves = 1 << max(0, len(segments) - 1).bit_length()
        self.texts = [t for t, _ in segments] + [""] * (self.leaves - len(segments))
        self.sums = np.zeros((2 * self.leaves, 2), np.int64)
        self.sums[self.leaves : self.leaves + len(segments)] = np.array([(len(t), n) for t, n in segments]).reshape(-1, 2)
        for level in range(self.leaves.bit_length() - 2, -1, -1):
            nodes = np.arange(1 << level, 2 << level)
            self.sums[nodes] = self.sums[2 * nodes] + self.sums[2 * nodes + 1]
        self.encoded = 0

    @classmethod
    def of(cls, text: str, encoding: tiktoken.Encoding) -> TokenTree:
        return cls([(part, len(encoding.encode_ordinary(part))) for part in split_segments(text)], encoding)

    @property
    def characters(self) -> int:
        return int(self.sums[1, 0])

    @property
    def tokens(self) -> int:
        return int(self.sums[1, 1])

    def segments(self) -> list[tuple[str, int]]:
        """Segments in order; those that edits have made long are cut again."""
        found = []
        for text, n in zip(self.texts, self.sums[self.leaves :, 1].tolist()):
            if len(text) > LONG:
                found += [(part, len(self.encoding.encode_ordinary(part))) for part in split_segments(text)]
            elif text:
                found.append((text, n))
        return found

    def _leaf(self, place: int) -> tuple[int, int]:
        """The segment that holds a character, and where it starts."""
        node, start = 1, 0
        while node < self.leaves:
            node *= 2
            if place - start >= self.sums[node, 0]:
                start += int(self.sums[node, 0])
                node += 1
        return node - self.leaves, start

    def _set(self, leaf: int, text: str) -> None:
        self.texts[leaf] = text
        self.encoded += len(text)
        node = leaf + self.leaves
        change = np.array([len(text), len(self.encoding.encode_ordinary(text))]) - self.sums[node]
        while node:
            self.sums[node] += change
            node //= 2

    def replace(self, start: int, end: int, text: str) -> None:
        """Put ``text`` in the place of the characters from start to end (exclusive)."""
        size = self.characters
        start = min(max(start, 0), size)
        end = min(max(end, start), size)
        # The border before this segment is too far from the edit to be moved by it.
        first, offset = self._leaf(max(0, start - CONTEXT))
        last, _ = self._leaf(max(0, min(end, size - 1)))
        joined = "".join(self.texts[first : last + 1])
        joined = joined[: start - offset] + text + joined[end - offset :]
        # The border after it may have gone.  Then the next segment belongs to the edit too.
        while joined and (after := self._next(last)) and not is_border(joined, self.texts[after]):
            joined, last = joined + self.texts[after], after
        for leaf in range(first, last + 1):
            if leaf == first or self.texts[leaf]:
                self._set(leaf, joined if leaf == first else "")

    def _next(self, leaf: int) -> int | None:
        return next((i for i in range(leaf + 1, self.leaves) if self.texts[i]), None)


def split_segments(text: str) -> list[str]:
    """Cut a text where a pre-token ends that isn't white space: there, both sides split alone as they do together."""
    parts, start, n = [], 0, 0
    for match in _PRE_TOKEN.finditer(text):
        n += 1
        if n >= SEGMENT and not match[0][-1].isspace():
            parts.append(text[start : match.end()])
            start, n = match.end(), 0
    return [*parts, text[start:]] if start < len(text) else parts


def is_border(before: str, after: str) -> bool:
    """Whether segments may be cut between two texts."""
    return not before[-1].isspace() and any(
        m.end() == len(before) for m in _PRE_TOKEN.finditer(before + after[:CONTEXT]))


@lru_cache(maxsize=2)
def _encoding(ranks: str) -> tiktoken.Encoding:
    pairs = (line.split() for line in ranks.splitlines() if line)
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks={base64.b64decode(t): int(i) for t, i in pairs},
                             special_tokens={})


def read_ranks(path: str) -> str:
    """Text of a file of token ranks."""
    return Path(path).read_text()


def token_index(docs: DataFrame, ranks: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Split every text into segments and count their tokens.

    Returns (id, segments, n_tokens).  A null or empty text has no segments.
    Repeated rows are indexed as often as they occur.  The result is meant to be
    stored, and :func:`edited_index` brings it up to date.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    @F.pandas_udf(INDEX)
    def index(texts: pd.Series) -> pd.Series:
        encoding = _encoding(shared.value)
        return pd.Series([_rows(TokenTree.of(t or "", encoding)) for t in texts], dtype=object)

    found = docs.select(F.col(id_col), index.asNondeterministic()(F.col(text_col)).alias("segments"))
    return found.withColumn("n_tokens", _total("segments"))


def _rows(tree: TokenTree) -> list[dict]:
    return [{"text": t, "tokens": n} for t, n in tree.segments()]


def _total(segments: str):
    return F.aggregate(segments, F.lit(0).cast("bigint"), lambda total, s: total + s["tokens"])


def edited_index(index: DataFrame, edits: DataFrame, ranks: str, id_col: str = "doc_id") -> DataFrame:
    """Apply edits to an index from :func:`token_index`.

    ``edits`` has (id, edit_no, start, end, replacement): the characters from start to end
    (exclusive) of the text as the edits before left it are replaced.  Edits of a document apply
    by ``edit_no``, ties by the other columns.  Places beyond the text count as its end, a null place as 0
    and a null replacement as none.  Edits of unknown documents are ignored.

    Returns one row per row of ``index``: (id, segments, n_tokens, n_encoded).  The last is the number of
    characters that had to be encoded again.  All edits of one document are applied in one task.
    """
    shared = index.sparkSession.sparkContext.broadcast(ranks)
    whole = edits.select(id_col, F.struct(
        "edit_no", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("start", "end")],
        F.coalesce("replacement", F.lit("")).alias("replacement")).alias("edit"))
    grouped = whole.groupBy(F.col(id_col).alias("_id")).agg(F.sort_array(F.collect_list("edit")).alias("_edits"))

    @F.pandas_udf(f"segments {INDEX}, n_encoded bigint")
    def apply(segments: pd.Series, changes: pd.Series) -> pd.DataFrame:
        encoding, found = _encoding(shared.value), []
        for parts, todo in zip(segments, changes):
            tree = TokenTree([(p["text"], p["tokens"]) for p in ([] if parts is None else parts)], encoding)
            for edit in [] if todo is None else todo:
                tree.replace(edit["start"], edit["end"], edit["replacement"])
            found.append((_rows(tree), tree.encoded))
        return pd.DataFrame(found, columns=["segments", "n_encoded"])

    changed = index.join(grouped, F.col(id_col) == F.col("_id"), "left").withColumn(
        "_new", apply.asNondeterministic()("segments", "_edits"))
    return changed.select(id_col, "_new.segments", _total("_new.segments").alias("n_tokens"), "_new.n_encoded")
