"""Byte-pair encoding of texts by prefix-sharing trie traversal, and decoding.

Byte-pair merges have a useful property: a list of tokens is the encoding of its
characters exactly if every two neighbours are the encoding of theirs.  So the
encoding of a word's prefix is known from its last token, followed by the
encoding of what comes before that token.

Distinct words are inserted in a trie.  A depth-first walk keeps the last token of
every prefix on the way, so prefixes that words share are encoded once.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from slotweave.llm.columns import others, unused

# Words that a task remembers from the current and from the previous round.
CACHED_WORDS = 150_000
CACHED_PAIRS = 500_000
# Texts whose new words share a trie.
TEXTS = 512
_NEVER = float("inf")


class TrieEncoder:
    """Encodes words with the vocabulary and merges of a BPE model."""

    def __init__(self, vocabulary: dict[str, int], merges: Iterable[tuple[str, str]], word_end: str):
        self.vocabulary = vocabulary
        self.word_end = word_end
        self.names = {i: t for t, i in vocabulary.items()}
        self.order = {pair: i for i, pair in enumerate(merges)}
        # How each token is made: its two parts and the place of that merge.
        self.made = {"".join(pair): (*pair, i) for pair, i in reversed(self.order.items())}
        # Whether a token ends an encoding after another one or as a word's first; by both numbers in one.
        self.size = max(vocabulary.values()) + 1
        self.follows: dict[int, bool] = {}

    def _edge(self, token: str, side: int) -> list[tuple[str, float]]:
        """The parts that stand at one edge of a token while it is merged, and when each is made."""
        parts = []
        while token in self.made:
            parts.append((token, self.made[token][2]))
            token = self.made[token][side]
        return [*parts, (token, -1)][::-1]

    def _stay_apart(self, left: str, right: str, until: float = _NEVER) -> bool:
        """Whether two tokens stand side by side once all merges before ``until`` are done.

        They do if no merge across their border comes before the merges that make them.
        """
        lefts, rights = self._edge(left, 1), self._edge(right, 0)
        i = j = 0
        while True:
            across = self.order.get((lefts[i][0], rights[j][0]), _NEVER)
            next_left = lefts[i + 1][1] if i + 1 < len(lefts) else _NEVER
            next_right = rights[j + 1][1] if j + 1 < len(rights) else _NEVER
            if across < until and across < next_left and across <= next_right:
                return False
            if next_left == next_right == _NEVER:
                return True
            # Of equal merges, the one further left comes first.
            i, j = (i + 1, j) if next_left <= next_right else (i, j + 1)

    def _is_whole(self, token: str) -> bool:
        """Whether a token's characters merge to itself."""
        if token not in self.made:
            return True
        left, right, at = self.made[token]
        return self._is_whole(left) and self._is_whole(right) and self._stay_apart(left, right, at)

    def _can_follow(self, before: int, token: int) -> bool:
        """Whether ``token`` ends an encoding after the token ``before``, or as the first if that is the vocabulary's size."""
        name = self.names[token]
        fits = self._is_whole(name) if before == self.size else self._stay_apart(self.names[before], name)
        self.follows[before * self.size + token] = fits
        return fits

    def encode(self, words: Iterable[str]) -> Iterator[tuple[str, list[int]]]:
        """(word, token ids) of every distinct word.

        Sorted words are a trie in depth-first order: what a word shares with the
        one before it is the path that the walk keeps.
        """
        if len(self.follows) > CACHED_PAIRS:
            self.follows.clear()
        vocabulary, follows, size = self.vocabulary, self.follows, self.size
        # For every prefix on the path, its last token and where that token starts.
        tokens: list[int] = []
        starts: list[int] = []
        previous = ""
        for word in sorted(words):
            end, most = 0, min(len(tokens), len(word) - 1)
            while end < most and word[end] == previous[end]:
                end += 1
            del tokens[end:], starts[end:]
            # The last character carries the mark of the word's end, so its state isn't shared.
            for end in range(end, len(word)):
                mark = self.word_end if end == len(word) - 1 else ""
                start = end
                while True:
                    token = vocabulary.get(word[start : end + 1] + mark)
                    if token is not None:
                        before = tokens[start - 1] if start else size
                        fits = follows.get(before * size + token)
                        if fits or fits is None and self._can_follow(before, token):
                            break
                    if not start:
                        raise ValueError(f"the vocabulary cannot spell {word!r}")
                    start -= 1
                tokens.append(token)
                starts.append(start)
            ids, end = [], len(word)
            while end:
                ids.append(tokens[end - 1])
                end = starts[end - 1]
            yield word, ids[::-1]
            tokens.pop()
            starts.pop()
            previous = word


class TextEncoder:
    """Encodes whole texts as the tokenizer file says, for tokenizers that drop white space."""

    def __init__(self, specification: str):
        spec = json.loads(specification)
        model = spec["model"]
        pairs = (p if isinstance(p, list) else p.split(" ") for p in model["merges"])
        self.trie = TrieEncoder(model["vocab"], map(tuple, pairs), model["end_of_word_suffix"] or "")
        # Only the library's rules for splitting are needed, not its model.
        tokenizer = Tokenizer.from_str(json.dumps({**spec, "added_tokens": [], "model": {**model, "vocab": {}, "merges": []}}))
        self.normalizer, self.splitter = tokenizer.normalizer, tokenizer.pre_tokenizer
        self.pattern = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.special = {t["content"].encode(): np.int32(t["id"]).tobytes() for t in spec["added_tokens"]}
        self.special_pattern = re.compile(b"(%s)" % b"|".join(map(re.escape, self.special)))
        # Token ids of chunks between white space: those used lately, and those used before.
        self.chunks: dict[bytes, bytes] = {}
        self.older: dict[bytes, bytes] = {}

    def _split(self, chunks: list[bytes]) -> dict[bytes, list[str]]:
        """Words of each chunk by the tokenizer's own rules."""
        # ASCII is lower-cased and split alike everywhere.  What is beyond it depends on the library's Unicode tables.
        words = {c: self.pattern.findall(text.lower()) if c.isascii() and (text := c.decode()).isprintable() else [] for c in chunks}
        rest = [c for c, found in words.items() if not found]
        # A chunk may hold white space beyond ASCII.  All others are split in one call.
        plain = [c for c in rest if (text := c.decode()).split() == [text]]
        for c in set(rest).difference(plain):
            words[c] = [w for w, _ in self.splitter.pre_tokenize_str(self.normalizer.normalize_str(c.decode()))]
        text = self.normalizer.normalize_str(b" ".join(plain).decode())
        found = self.splitter.pre_tokenize_str(text)
        ends = np.cumsum([len(x) + 1 for x in text.split(" ")])
        for i, (word, _) in zip(np.searchsorted(ends, [start for _, (start, _) in found], "right").tolist(), found):
            words[plain[i]].append(word)
        return words

    def _learn(self, chunks: set[bytes]) -> None:
        """Make sure that the ids of these chunks are remembered."""
        if len(self.chunks) > CACHED_WORDS:
            self.chunks, self.older = {}, self.chunks
        missing = chunks - self.chunks.keys()
        self.chunks.update((c, self.older[c]) for c in missing & self.older.keys())
        if new := [c for c in missing if c not in self.older]:
            words = self._split(new)
            ids = {w: np.array(i, np.int32).tobytes() for w, i in self.trie.encode({w for ws in words.values() for w in ws})}
            self.chunks.update((c, b"".join([ids[w] for w in ws])) for c, ws in words.items())

    def encode(self, texts: Iterable[str | None]) -> list[np.ndarray]:
        """Token ids of every text."""
        parts = [self.special_pattern.split((t or "").encode()) if self.special else [(t or "").encode()] for t in texts]
        # On bytes, split() parts words at ASCII white space only; the tokenizer's own rules see to the rest.
        self._learn({c for text in parts for part in text[::2] for c in part.split()})
        return [np.frombuffer(b"".join(
            self.special[part] if i % 2 else b"".join(map(self.chunks.__getitem__, part.split())) for i, part in enumerate(text)
        ), np.int32) for text in parts]


@lru_cache(maxsize=2)
def _tokens(specification: str) -> dict[int, str]:
    """Tokens by id, special ones included."""
    spec = json.loads(specification)
    return {i: t for t, i in spec["model"]["vocab"].items()} | {t["id"]: t["content"] for t in spec["added_tokens"]}


@lru_cache(maxsize=2)
def _encoder(specification: str) -> TextEncoder:
    return TextEncoder(specification)


def read_tokenizer(path: str) -> str:
    """A tokenizer file's text, checked to be of the kind that this module encodes."""
    text = Path(path).read_text(encoding="utf-8")
    spec = json.loads(text)
    model = spec["model"]
    plain = model["type"] == "BPE" and not any(model.get(k) for k in ("dropout", "byte_fallback", "ignore_merges", "continuing_subword_prefix"))
    apart = all(not t["normalized"] and not t["lstrip"] and not t["rstrip"] and not t["single_word"] for t in spec["added_tokens"])
    if not plain or not apart or spec["decoder"] or spec["post_processor"]:
        raise ValueError(f"{path} needs tokenizer features that aren't supported")
    return text


def encoded(docs: DataFrame, tokenizer: str, text_col: str = "text", ids_col: str = "ids") -> DataFrame:
    """Add the token ids of every text, as the ``tokenizer`` (from :func:`read_tokenizer`) gives them.

    A null or empty text has no tokens, and repeated rows are encoded alike.  A column of the name
    ``ids_col`` is replaced.  An empty table gives an empty result.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        return _in_parts(texts, pa.list_(pa.int32()), _encoder(shared.value).encode)

    return docs.withColumn(ids_col, encode.asNondeterministic()(F.col(text_col)))


def _in_parts(values: pa.Array, kind: pa.DataType, change: Callable[[list], Iterable]) -> pa.Array:
    """Change an Arrow array a part at a time, so that few of its values are Python objects at once."""
    changed = (change(values[i : i + TEXTS].to_pylist()) for i in range(0, len(values), TEXTS))
    parts = [part if isinstance(part, pa.Array) else pa.array(part, kind) for part in changed]
    return pa.concat_arrays(parts) if parts else pa.array([], kind)


def round_trip(docs: DataFrame, tokenizer: str, text_col: str = "text", ids_col: str = "ids", decoded_col: str = "decoded") -> DataFrame:
    """Add what :func:`encoded` and then :func:`decoded` add, in one pass, so that no second set of workers is needed."""
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)
    kind = pa.struct([("ids", pa.list_(pa.int32())), ("decoded", pa.string())])

    @F.arrow_udf("ids array<int>, decoded string")
    def both(texts: pa.Array) -> pa.Array:
        encoder, tokens = _encoder(shared.value), _tokens(shared.value)

        def change(part: list) -> pa.Array:
            ids = encoder.encode(part)
            texts = [" ".join(map(tokens.__getitem__, row.tolist())) for row in ids]
            return pa.StructArray.from_arrays([pa.array(ids, kind[0].type), pa.array(texts, pa.string())], fields=list(kind))

        return _in_parts(texts, kind, change)

    name = unused(docs, "_tokens")
    return docs.withColumn(name, both.asNondeterministic()(F.col(text_col))).select(
        *others(docs, (ids_col, decoded_col)), F.col(f"{name}.ids").alias(ids_col), F.col(f"{name}.decoded").alias(decoded_col))


def decoded(docs: DataFrame, tokenizer: str, ids_col: str = "ids", text_col: str = "decoded") -> DataFrame:
    """Add the text of token ids: their tokens joined by a space.  Null ids give an empty text."""
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)

    @F.arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        tokens = _tokens(shared.value)
        return _in_parts(ids, pa.string(), lambda rows: [" ".join(map(tokens.__getitem__, row or [])) for row in rows])

    return docs.withColumn(text_col, decode.asNondeterministic()(F.col(ids_col)))
