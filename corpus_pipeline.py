"""Prepare a corpus of documents for training a language model.

Documents without a language go, one document of each group of near-duplicates
stays, live secrets are masked, sources are mixed to their target weights, and the
texts are encoded and decoded.  Each stage takes (spark, docs, folder of the input tables).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotweave.llm.bpe import round_trip
from slotweave.llm.columns import others, unused
from slotweave.llm.language import identified, train_language_model, with_letters
from slotweave.llm.mixing import mixed
from slotweave.llm.queries import word_tokenizer
from slotweave.llm.secrets import masked_secrets
from slotweave.llm.simhash import drop_near_duplicates
from slotweave.llm.staging import limit_batches, staged


def with_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that have a language, predicted where none is given; those without any letter go."""
    limit_batches(spark)
    model = train_language_model(docs)
    if not model.languages:
        return docs.where(with_letters(F.col("text")))
    # The columns that the prediction adds may be the table's own.
    row = unused(docs, "_row")
    found = identified(docs.select("text", F.struct(*others(docs)).alias(row)), model)
    # Only texts without a letter score 0.
    columns = [F.coalesce(f"{row}.lang", "lang_pred").alias(c) if c == "lang" else F.col(row)[c].alias(c) for c in docs.columns]
    return found.where("score > 0").select(*columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group whose fingerprints differ in at most three bits."""
    limit_batches(spark)
    return drop_near_duplicates(docs, words_per_shingle=3, max_bits=3)


def without_live_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with live secrets masked in their texts."""
    limit_batches(spark)
    return masked_secrets(docs)


def mixed_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Each document as often as the mix takes it."""
    # The columns that the mix adds may be the table's own.
    row = unused(docs, "_row")
    taken = mixed(docs.select("doc_id", "text", "source", F.struct(*others(docs)).alias(row))).where("copies > 0")
    return taken.select(row, F.explode(F.sequence(F.lit(1), F.col("copies")))).select(*[F.col(row)[c].alias(c) for c in docs.columns])


def tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of each document and a digest of the text they decode to, with its id, language and source."""
    limit_batches(spark)
    return round_trip(docs, word_tokenizer()).select(
        "doc_id", "lang", "source", "ids", F.size("ids").alias("n_tokens"), F.sha2("decoded", 256).alias("decoded_sha256"))


STAGES = [
    ("language ID", with_language),
    ("SimHash near-dedup", without_near_duplicates),
    ("secret scans", without_live_secrets),
    ("mixing sources to target weights", mixed_sources),
    ("BPE encoding and decoding", tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``; each reads what the one before it wrote."""
    docs = spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, folder), name.lower().replace(" ", "-"))
    return docs
