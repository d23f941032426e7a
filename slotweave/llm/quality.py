"""Quality scores of documents by a factorisation machine.

A document is described by its hashed words and symbol runs, by statistics of its
structure and by its length as metadata.  The model has a weight per feature
and one per pair of features, the latter as products of short vectors.  The sum
over all pairs comes in linear time: half of the squared sum less the sum of squares.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TOKEN = re.compile(r"\w+|[^\w\s]+")
WORD_BUCKETS = 1 << 15
STATISTICS = 11
FEATURES = WORD_BUCKETS + STATISTICS
FACTORS = 8
# Labelled documents that the model learns from at most, picked by a hash of their id.
SAMPLE = 12_000
EPOCHS = 10
BATCH = 128
RATE = 0.05
SEED = 11
CACHED_WORDS = 1 << 20


class _Buckets(dict):
    """Bucket of each word, remembered."""

    def __missing__(self, word: str) -> int:
        if len(self) >= CACHED_WORDS:
            self.clear()
        bucket = self[word] = zlib.crc32(word.lower().encode()) % WORD_BUCKETS
        return bucket


_BUCKETS = _Buckets()


def features(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers and values of a text; a null text is an empty one."""
    text = text or ""
    tokens = TOKEN.findall(text)
    buckets = np.fromiter(map(_BUCKETS.__getitem__, tokens), np.int32, len(tokens))
    words, counts = np.unique(buckets, return_counts=True)
    weights = np.log1p(counts)
    weights /= max(1e-9, np.linalg.norm(weights))
    data = np.bincount(np.frombuffer(text.encode(), np.uint8), minlength=256)
    size, letters = max(1, data.sum()), max(1, data[65:91].sum() + data[97:123].sum() + data[128:].sum())
    lines = text.split("\n")
    statistics = [
        np.log1p(size) / 10, np.log1p(len(tokens)) / 10, letters / size, data[65:91].sum() / letters, data[48:58].sum() / size,
        (data[33:48].sum() + data[58:65].sum() + data[91:97].sum() + data[123:127].sum()) / size,
        len(words) / max(1, len(tokens)), len(set(lines)) / len(lines), len(lines) / max(1, len(tokens)),
        counts.max(initial=0) / max(1, len(tokens)), (buckets[1:] == buckets[:-1]).sum() / max(1, len(tokens)),
    ]
    return (np.concatenate([words, np.arange(WORD_BUCKETS, FEATURES, dtype=np.int32)]),
            np.concatenate([weights, statistics]).astype(np.float32))


@dataclass(frozen=True)
class FactorisationMachine:
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def score(self, numbers: np.ndarray, values: np.ndarray) -> float:
        """Probability of label 1 if both labels were equally common."""
        factors = self.factors[numbers]
        pairs = ((values @ factors) ** 2 - values**2 @ factors**2).sum() / 2
        return float(1 / (1 + np.exp(-np.clip(self.bias + values @ self.weights[numbers] + pairs, -30, 30))))


def fit(rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray) -> FactorisationMachine:
    """Fit by gradient steps whose size adapts to each parameter; both labels count the same in total."""
    rng = np.random.default_rng(SEED)
    share = np.clip(labels.mean() if len(labels) else 0.5, 0.01, 0.99)
    worth = np.where(labels > 0, 0.5 / share, 0.5 / (1 - share))
    bias, weights = 0.0, np.zeros(FEATURES, np.float32)
    factors = rng.normal(0, 0.05, (FEATURES, FACTORS)).astype(np.float32)
    seen_w, seen_v, seen_b = np.full(FEATURES, 1e-3, np.float32), np.full((FEATURES, FACTORS), 1e-3, np.float32), 1e-3
    for _ in range(EPOCHS if rows else 0):
        order = rng.permutation(len(rows))
        for i in range(0, len(order), BATCH):
            some = order[i : i + BATCH]
            sizes = [len(rows[j][0]) for j in some]
            numbers, values = (np.concatenate([rows[j][k] for j in some]) for k in (0, 1))
            starts, of = np.r_[0, np.cumsum(sizes)[:-1]], np.repeat(np.arange(len(some)), sizes)
            scaled = factors[numbers] * values[:, None]
            sums = np.add.reduceat(scaled, starts)
            score = bias + np.add.reduceat(weights[numbers] * values, starts) + (
                sums**2 - np.add.reduceat(scaled**2, starts)).sum(axis=1) / 2
            error = (worth[some] * (1 / (1 + np.exp(-np.clip(score, -30, 30))) - labels[some]) / len(some)).astype(np.float32)
            used, place = np.unique(numbers, return_inverse=True)
            step = error[of] * values
            slope_w = np.bincount(place, step, len(used)).astype(np.float32)
            slopes = step[:, None] * (sums[of] - scaled)
            slope_v = np.stack([np.bincount(place, slopes[:, k], len(used)) for k in range(FACTORS)], axis=1).astype(np.float32)
            slope_b = float(error.sum())
            seen_w[used] += slope_w**2
            seen_v[used] += slope_v**2
            seen_b += slope_b**2
            weights[used] -= RATE * slope_w / np.sqrt(seen_w[used])
            factors[used] -= RATE * slope_v / np.sqrt(seen_v[used])
            bias -= RATE * slope_b / seen_b**0.5
    return FactorisationMachine(bias, weights, factors)


def train_quality_model(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        label_col: str = "quality", sample: int = SAMPLE) -> FactorisationMachine:
    """Learn from the texts of at most ``sample`` rows of ``labels`` (id, label 0 or 1).

    Rows with a null id or label teach nothing.  Without any labelled text the
    model gives every document about the same score.
    """
    picked = labels.select(F.col(id_col).alias("id"), F.col(label_col).alias("label")).dropna().orderBy(
        F.xxhash64("id"), "label").limit(sample)

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [features(t) for t in batch["text"]]
            yield pd.DataFrame({"id": batch["id"], "label": batch["label"], "numbers": [n.tobytes() for n, _ in found],
                                "values": [v.tobytes() for _, v in found]})

    # The picked rows have a bound, so they may be sent to every task.
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(picked), "id")
    kind = picked.schema["id"].dataType.simpleString()
    rows = texts.mapInPandas(describe, f"id {kind}, label double, numbers binary, values binary").toPandas()
    rows = rows.sort_values(["id", "label"], ignore_index=True)
    return fit([(np.frombuffer(n, np.int32), np.frombuffer(v, np.float32)) for n, v in zip(rows["numbers"], rows["values"])],
               rows["label"].to_numpy(np.float32))


def scored(docs: DataFrame, model: FactorisationMachine, text_col: str = "text") -> DataFrame:
    """Add ``score``, from 0 to 1: the higher, the likelier is quality label 1.

    A column of this name is replaced.  Null and empty texts are scored alike, and so are repeated
    rows.  An empty table gives an empty result.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([shared.value.score(*features(t)) for t in texts], dtype="float64")

    return docs.withColumn("score", score.asNondeterministic()(F.col(text_col)))
