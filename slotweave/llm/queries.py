"""Ready-made queries over a folder of tables: (spark, folder) to a DataFrame.

The folder holds ``documents`` (doc_id, text, lang, source, n_chars), ``embeddings``
(vec_id, embedding, label) and ``labels`` (doc_id, quality) as Parquet.  Every query
runs over whole tables and whole texts.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slotweave.llm.bpe import read_tokenizer, round_trip
from slotweave.llm.divergence import source_divergence
from slotweave.llm.embeddings import near_duplicate_embeddings
from slotweave.llm.filter_audit import failed_filters, filter_interactions
from slotweave.llm.language import identified, train_language_model
from slotweave.llm.licenses import license_notices
from slotweave.llm.mixing import mixed
from slotweave.llm.neighbours import nearest_vectors
from slotweave.llm.quality import scored, train_quality_model
from slotweave.llm.secrets import KINDS, scanned_secrets, span_text
from slotweave.llm.simhash import near_duplicate_documents
from slotweave.llm.top_products import top_products

WORD_TOKENIZER = "word_bpe_49k.json"
GOOD_SCORE = 0.3


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def word_tokenizer(folder: str | None = None) -> str:
    """The word tokenizer in ``folder``, by default the one that TOKENIZER_DIR names."""
    return read_tokenizer(os.path.join(folder or os.environ["TOKENIZER_DIR"], WORD_TOKENIZER))


def _fold(folds: int) -> Column:
    """A document's fold by the checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def embedding_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicate embeddings with the same label."""
    return near_duplicate_embeddings(_table(spark, folder, "embeddings"), min_cosine=0.93)


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: how many of each kind, where, and how many are live."""
    found = scanned_secrets(_table(spark, folder, "documents"))
    known = F.filter("secrets", lambda s: s["kind"] != KINDS.index("token"))
    of = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == KINDS.index(kind))).cast("bigint")
    return found.select(
        "doc_id", *[of(kind).alias(f"n_{kind}") for kind in KINDS[:3]],
        F.sha2(span_text(known), 256).alias("base_sha256"), span_text(F.col("secrets")).alias("spans"),
        F.size(F.filter("secrets", lambda s: s["live"])).cast("bigint").alias("n_live"))


def document_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose fingerprints differ in at most three bits."""
    return near_duplicate_documents(_table(spark, folder, "documents"), words_per_shingle=3, max_bits=3)


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """License notices of every document."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return license_notices(docs).drop("text")


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the text that they decode to."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return round_trip(docs, word_tokenizer()).select(
        "doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def embedding_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 best other vectors by inner product for every twentieth vector."""
    return top_products(_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0, k=20, scale=64)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of all sources takes of every document."""
    return mixed(_table(spark, folder, "documents")).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document; one fold of four is held out from learning."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = _fold(4) == 2
    model = train_language_model(docs.where(~held_out))
    return identified(docs.select("doc_id", "text", held_out.alias("held_out")), model).drop("text")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document; one fold of five is held out from learning."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    held_out = _fold(5) == 0
    model = train_quality_model(docs, _table(spark, folder, "labels").where(~held_out))
    return scored(docs.withColumn("held_out", held_out), model).drop("text").withColumn(
        "predicted", (F.col("score") >= GOOD_SCORE).cast("int"))


def document_source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """How the word use of each source diverges from others of its language, and by which words."""
    return source_divergence(_table(spark, folder, "documents"))


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """About the 5 nearest other vectors by cosine for every fiftieth vector."""
    return nearest_vectors(_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0, k=5)


def document_filter_audit(spark: SparkSession, folder: str) -> DataFrame:
    """What five quality filters keep and remove in every order in which they can be applied."""
    return filter_interactions(_table(spark, folder, "documents"), _table(spark, folder, "labels"), failed_filters(F.col("text")))
