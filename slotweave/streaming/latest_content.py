"""Keep a keyed table of the latest delivered content row, from a stream.

Content rows arrive as Parquet files, in any order and with repeats.  The
table holds one row per key: the one with the greatest ``row_ord``.  An
older row arriving later never replaces a newer one, and repeats change
nothing, because every merge keeps the greatest ``row_ord`` per key.

Each micro-batch writes its own latest row per key to a folder named after the
batch, and nothing that was written before is touched.  A stop at any point loses
no row: the replayed batch replaces its own folder.  Reading picks the latest row
per key over the batches, with a combining aggregation.

Every so many batches, one also takes in the latest rows of all before it, and
reading starts from there.  So it costs no more as deliveries add up.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from slotweave.plans.sinks import _exists

BATCH = "_batch"
# One batch of so many holds all rows before it.
MERGE_EVERY = 50


def latest_per_key(df: DataFrame, keys: Sequence[str], order: str = "row_ord") -> DataFrame:
    cols = [c for c in df.columns if c not in keys]
    picked = F.max_by(F.struct(*[F.col(f"`{c}`") for c in cols]), F.col(order))
    return df.groupBy(*keys).agg(picked.alias("_w")).select(*keys, *[F.col(f"_w.`{c}`").alias(c) for c in cols])


class LatestTable:
    """The keyed latest-row table, stored under ``root``."""

    def __init__(self, spark: SparkSession, root: str, keys: Sequence[str], order: str = "row_ord"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.keys = list(keys)
        self.order = order

    def add(self, batch: DataFrame, batch_id: int) -> None:
        """Store a batch; adding it again changes nothing."""
        if _merges(batch_id) and _exists(self.spark, self.root):
            batch = batch.unionByName(self._stored(batch.schema, before=batch_id))
        latest_per_key(batch, self.keys, self.order).write.mode("overwrite").parquet(f"{self.root}/{BATCH}={batch_id}")

    def _stored(self, schema: StructType, before: int | None = None) -> DataFrame:
        """Rows of the batches from the last finished merge on, up to the batch ``before``."""
        done = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{BATCH}=*/_SUCCESS")
        found = done.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).globStatus(done)
        batches = [int(f.getPath().getParent().getName().split("=")[1]) for f in found or ()]
        first = max((b for b in batches if _merges(b) and (before is None or b < before)), default=0)
        rows = self.spark.read.schema(StructType([*schema.fields, StructField(BATCH, LongType())])).parquet(self.root)
        rows = rows.where(F.col(BATCH) >= first)
        return (rows if before is None else rows.where(F.col(BATCH) < before)).select(*schema.names)

    def read(self, schema: StructType) -> DataFrame:
        """The latest row per key of everything added."""
        if not _exists(self.spark, self.root):
            return self.spark.createDataFrame([], schema)
        return latest_per_key(self._stored(schema), self.keys, self.order)


def _merges(batch_id: int) -> bool:
    return (batch_id + 1) % MERGE_EVERY == 0


def run_latest_stream(
    spark: SparkSession,
    rows: DataFrame,
    table: LatestTable,
    checkpoint: str,
    available_now: bool = True,
):
    """Start (and with ``available_now`` finish) the upsert stream."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        if not batch.isEmpty():
            table.add(batch, batch_id)

    writer = rows.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query
