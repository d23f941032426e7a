"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from slotweave.plans.sinks import checkpoint_root


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder under ``spark.checkpoint.dir`` and return it read back.

    What follows neither recomputes ``df`` nor depends on the executors that
    made it.  The folder is deleted when the application ends.
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark)}/slotweave/corpus/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).deleteOnExit(folder)
    return spark.read.schema(df.schema).parquet(path)


def limit_batches(spark: SparkSession, size: str = "4m") -> None:
    """Let this session pass about ``size`` of rows to Python at once, unless it has a limit already.

    By default, the limit is a number of rows.  So many documents take an executor much memory, several times over.
    """
    key = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(key, None) is None:
        spark.conf.set(key, size)
