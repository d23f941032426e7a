"""Language identification by multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotweave.llm.columns import others, unused

UNKNOWN = "und"
ORDERS = (1, 2, 3)
BUCKET_BITS = 16
# Characters whose n-grams are looked up at once.
CHUNK = 1 << 18
# Training documents per language, about.
PER_LANGUAGE = 4000


def ngram_buckets(texts: Iterable[str]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Buckets of all character n-grams of the lower-cased texts, many texts at a time.

    Also gives the numbers of the texts that they are from, and where each one's start.
    """
    for first, some in _batches(texts):
        data = [f" {t.lower()} ".encode("utf-32-le") for t in some]
        codes, of = np.frombuffer(b"".join(data), np.uint32), np.repeat(np.arange(first, first + len(data)), [len(d) // 4 for d in data])
        for n in ORDERS:
            for i in range(0, len(codes) - n + 1, CHUNK):
                part, numbers = codes[i : i + CHUNK + n - 1], of[i : i + CHUNK + n - 1]
                size = len(part) - n + 1
                grams = part[:size] + np.uint32(n)
                for j in range(1, n):
                    grams = grams * np.uint32(0x01000193) ^ part[j : j + size]
                # An n-gram that begins in one text and ends in the next is none.
                whole = numbers[:size] == numbers[n - 1 :]
                if whole.any():
                    numbers = numbers[:size][whole]
                    starts = np.flatnonzero(np.r_[True, numbers[1:] != numbers[:-1]])
                    yield grams[whole] * np.uint32(0x9E3779B1) >> np.uint32(32 - BUCKET_BITS), numbers[starts], starts


def _batches(texts: Iterable[str]) -> Iterator[tuple[int, list[str]]]:
    """Texts in batches of about ``CHUNK`` characters, each with the number of its first text."""
    some, first, size = [], 0, 0
    for text in texts:
        some.append(text)
        size += len(text)
        if size >= CHUNK:
            yield first, some
            some, first, size = [], first + len(some), 0
    if some:
        yield first, some


def has_letter(text: str | None) -> bool:
    return text is not None and any(map(str.isalpha, text))


def with_letters(text: Column) -> Column:
    """:func:`has_letter` of a text column."""

    @F.pandas_udf("boolean")
    def check(texts: pd.Series) -> pd.Series:
        return pd.Series([has_letter(t) for t in texts], dtype=bool)

    return check.asNondeterministic()(text)


@dataclass(frozen=True)
class LanguageModel:
    """Log-probabilities of buckets (rows) in languages (columns), and of the languages."""

    languages: tuple[str, ...]
    buckets: np.ndarray
    priors: np.ndarray

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """The likeliest language of each text and its probability; unknown with 0 if there is no letter.

        The n-grams of many texts are looked up at once and summed per text.
        """
        known = [i for i, t in enumerate(texts) if self.languages and has_letter(t)]
        names, scores = [UNKNOWN] * len(texts), np.zeros(len(texts))
        if known:
            logs = np.tile(self.priors, (len(known), 1))
            for buckets, numbers, starts in ngram_buckets(texts[i] for i in known):
                logs[numbers] += np.add.reduceat(self.buckets.take(buckets, axis=0), starts, dtype=np.float64)
            best = logs.argmax(axis=1)
            scores[known] = 1 / np.exp(logs - logs.max(axis=1, keepdims=True)).sum(axis=1)
            for i, language in zip(known, best):
                names[i] = self.languages[language]
        return names, scores


def train_language_model(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
                         per_language: int = PER_LANGUAGE) -> LanguageModel:
    """Learn from about ``per_language`` documents of each language, picked by a hash of their id.

    Rows without a text or a language teach nothing.  The model has a row per
    bucket and a column per language, whatever the number of documents.
    """
    known = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).where(
        "text is not null and lang is not null")
    totals = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    languages = tuple(sorted(totals))
    if not languages:
        return LanguageModel((), np.empty((0, 0), np.float32), np.empty(0))
    shares = F.create_map(*[F.lit(x) for k in languages for x in (k, per_language / totals[k])])
    picked = known.where(F.pmod(F.xxhash64("id"), F.lit(1 << 30)) / float(1 << 30) < shares[F.col("lang")])

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                total = found.setdefault(lang, np.zeros(1 << BUCKET_BITS, np.int64))
                for buckets, *_ in ngram_buckets(texts):
                    total += np.bincount(buckets, minlength=1 << BUCKET_BITS)
        for lang, total in found.items():
            some = np.flatnonzero(total)
            yield pd.DataFrame({"lang": lang, "bucket": some, "n": total[some]})

    counts = (picked.select("text", "lang").mapInPandas(count, "lang string, bucket int, n bigint")
              .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas())
    table = np.ones((1 << BUCKET_BITS, len(languages)))
    table[counts["bucket"], [languages.index(x) for x in counts["lang"]]] += counts["n"]
    seen = np.array([totals[x] for x in languages], float)
    return LanguageModel(languages, np.log(table / table.sum(axis=0)).astype(np.float32), np.log(seen / seen.sum()))


def identified(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score``, the probability that the model gives it.

    Columns of these names are replaced.  A text that is null or has no letter
    gets ``und`` and 0.  Scores tie towards the language first in order.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(dict(zip(("lang_pred", "score"), shared.value.predict(texts.tolist()))))

    found, name = predict.asNondeterministic()(F.col(text_col)), unused(docs, "_language")
    return docs.withColumn(name, found).select(*others(docs, ("lang_pred", "score")), f"{name}.*")
