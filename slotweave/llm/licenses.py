"""License notices in texts: exact phrases, and short notices with a few edits.

A notice that may hold k edits is split into k + 1 seeds, one of which must
stand unchanged in any match.  Seeds are searched exactly.  Only around them
does the regex library match the notice with its edits.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotweave.llm.columns import others, unused

# Phrases that name a license by themselves.
PHRASES = (("mit", "under the mit license"), ("apache-2", "apache license version 2"), ("cc-by-nc", "cc by nc"))
# Notices that are also found with edits, and the words that tell each from notices of other licenses.
NOTICES = (
    ("mit", "released under the mit license", "mit"),
    ("mit", "permission is hereby granted free of charge", ""),
    ("apache-2", "licensed under the apache license version 2", "apache 2"),
    ("cc-by-nc", "licensed under cc by nc", "cc by nc"),
    ("gpl", "gnu general public license", "gnu"),
    ("mpl", "mozilla public license", "mozilla"),
    ("bsd", "redistribution and use in source and binary forms", ""),
)
# One edit is allowed for so many characters of a notice.
CHARACTERS_PER_EDIT = 10
# Of these, a word that names the license may hold one for so many of its own characters; shorter ones stand unchanged.
NAME_CHARACTERS_PER_EDIT = 6

#: Words are runs of digits, ASCII letters and all characters beyond ASCII, in lower case.
_WORDS = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 32 for c in range(256))


@dataclass(frozen=True)
class Notice:
    label: str
    phrase: bytes
    seeds: tuple[tuple[int, bytes], ...]
    pattern: regex.Pattern
    names: tuple[regex.Pattern, ...]

    @classmethod
    def of(cls, label: str, text: str, names: str) -> Notice:
        phrase = text.encode()
        edits = len(phrase) // CHARACTERS_PER_EDIT
        ends = np.linspace(0, len(phrase), edits + 2).astype(int)
        seeds = tuple((int(s), phrase[s:e]) for s, e in zip(ends[:-1], ends[1:]))
        pattern = regex.compile(b"(?b)(?<= )(?:%s){e<=%d}(?= )" % (regex.escape(phrase, literal_spaces=True), edits))
        return cls(label, phrase, seeds, pattern, tuple(
            regex.compile(b"(?:%s){e<=%d}" % (name, len(name) // NAME_CHARACTERS_PER_EDIT)) for name in names.encode().split()))

    def _named(self, match: bytes) -> bool:
        """Whether a match holds all words that name the license."""
        words = match.split()
        return all(any(map(name.fullmatch, words)) for name in self.names)

    def find(self, words: bytes) -> list[tuple[int, int, int]]:
        """(start, end, edits) of matches in space-separated words, without overlaps."""
        edits = len(self.seeds) - 1
        places = set()
        for offset, seed in self.seeds:
            at = words.find(seed)
            while at >= 0:
                places.add(at - offset)
                at = words.find(seed, at + 1)
        found: list[tuple[int, int, int]] = []
        for place in sorted(places):
            start = max(place - edits - 1, found[-1][1] if found else 0, 0)
            match = self.pattern.search(words, start, max(start, place + len(self.phrase) + edits + 1))
            if match and self._named(match[0]):
                found.append((*match.span(), sum(match.fuzzy_counts)))
        return found


@lru_cache(maxsize=1)
def _notices() -> tuple[Notice, ...]:
    return tuple(Notice.of(*n) for n in NOTICES)


def _phrase_starts(words: bytes, phrase: bytes) -> list[int]:
    """Places where the phrase's words stand one after the other."""
    places, at = [], words.find(b" %s " % phrase)
    while at >= 0:
        places.append(at)
        at = words.find(b" %s " % phrase, at + 1)
    return places


def scan(text: str | None, notices: tuple[Notice, ...]) -> dict:
    """What :func:`license_notices` says of one text."""
    parts = (text or "").encode().translate(_WORDS).split()
    words = b" %s " % b" ".join(parts)
    phrases = {label: _phrase_starts(words, phrase.encode()) for label, phrase in PHRASES}
    starts = [x for places in phrases.values() for x in places]
    found = [(s, e, n.label, 1 - edits / len(n.phrase)) for n in notices for s, e, edits in n.find(words)]
    spaces = np.flatnonzero(np.frombuffer(words, np.uint8) == 32) if starts or found else []
    word_at = lambda place: int(np.searchsorted(spaces, place))
    spans = [(word_at(s) - 1, word_at(e), label, like) for s, e, label, like in found]
    exact = sorted(label for label, places in phrases.items() if places)
    return {
        "n_words": len(parts), "n_base": len(starts),
        "first_word": word_at(min(starts)) if starts else None, "last_word": word_at(max(starts)) if starts else None,
        "base_labels": ",".join(exact), "labels": ",".join(sorted({*exact, *(s[2] for s in spans)})),
        "score": 1.0 if starts else max((s[3] for s in spans), default=0.0),
        "notices": [{"first_word": s, "end_word": e, "label": label, "likeness": like} for s, e, label, like in sorted(spans)],
    }


SCAN = ("n_words bigint, n_base bigint, first_word bigint, last_word bigint, base_labels string, labels string, "
        "score double, notices array<struct<first_word: bigint, end_word: bigint, label: string, likeness: double>>")
SCAN_COLUMNS = tuple(c.strip().split(" ")[0] for c in SCAN.split(", notices")[0].split(",")) + ("notices",)


def license_notices(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Find license notices in every text.

    Adds to ``docs``, replacing columns of the same names:

    * ``n_words``; words are runs of letters, digits and non-ASCII characters
    * ``n_base``, ``first_word``, ``last_word``: how often a license phrase stands in the
      text exactly, and the smallest and largest word number where one starts (null if none)
    * ``base_labels`` and ``labels``: licenses named by exact phrases, and by these or by notices with
      edits; distinct, sorted and joined by commas
    * ``score``: 1 for an exact phrase, else the likeness of the best notice, else 0
    * ``notices``: the spans found with edits, in words, end exclusive

    A null text is an empty one, and repeated rows are searched alike.  An empty table gives an empty result.
    """

    @F.pandas_udf(SCAN)
    def find(texts: pd.Series) -> pd.DataFrame:
        notices = _notices()
        found = pd.DataFrame([scan(t, notices) for t in texts], columns=list(SCAN_COLUMNS))
        return found.astype({"first_word": "Int64", "last_word": "Int64"})

    name = unused(docs, "_licenses")
    return docs.withColumn(name, find.asNondeterministic()(F.col(text_col))).select(*others(docs, SCAN_COLUMNS), f"{name}.*")
