"""Where the job writes, beside its published lookups: audit logs, quarantine and stage tables.

All writes are idempotent, so a job that stops part-way can simply be run
again:

* audit logs are appended after an anti-join on the row key, so replaying
  the same events adds nothing.
* quarantine and stage tables are overwritten whole.

Nothing here deletes files itself; replacement is Spark's overwrite commit.
"""

from __future__ import annotations

import hashlib
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotweave.operators.audit import AUDIT_KEY, AUDIT_SCHEMA

# Partition column of audit logs.
PERIOD = "_period"
# Parquet's default size of a row group.
ROW_GROUP_BYTES = 128 << 20


def _unless_set(spark: SparkSession, settings: dict[str, str]) -> None:
    for name, value in settings.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)


def repeat_texts_cheaply(spark: SparkSession) -> None:
    """Let Parquet files that this session writes hold a text once per row group, however many rows show it.

    Lookups show the same texts for many runs and slots.  By default, each row holds its own copy after the first
    megabyte of different texts, so files grow faster than the content.  A limit that the session has already stays.
    """
    _unless_set(spark, {"parquet.dictionary.page.size": str(ROW_GROUP_BYTES)})


def check_each_row(spark: SparkSession) -> None:
    """Let Parquet files that this session writes pass on their buffers after any row, if these are full.

    By default, a task buffers 100 rows before it looks at their size, which is too much if a row holds a slot's whole content.
    """
    _unless_set(spark, {f"parquet.{unit}.size.row.check.min": "1" for unit in ("page", "block")})


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for job state and checkpoints.

    It is the folder named by ``spark.checkpoint.dir``, or the context's checkpoint folder.
    When neither is set, it is a folder under the session's warehouse
    (``spark.sql.warehouse.dir``); the context's checkpoint folder is then set to it as well.
    On a cluster, a warehouse on one machine's disk is an error, since executors share no such folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/slotweave_state"
        if root.startswith(("file:", "/")) and not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


# Version of the state layout; a new layout starts from fresh folders.
STATE_VERSION = "v5"


def workspace(spark: SparkSession, job: str, inputs_root: str) -> str:
    """A folder for one job's state over one set of inputs."""
    tag = hashlib.sha1(inputs_root.rstrip("/").encode()).hexdigest()[:12]
    return f"{checkpoint_root(spark)}/slotweave/{STATE_VERSION}/{job}/{tag}"


def in_folders(df: DataFrame, columns: tuple[str, ...]) -> tuple[DataFrame, list[str]]:
    """The table with a copy of each column to name folders by, and the copies' names.

    A folder's name can't tell an empty text from a null, so the columns themselves are stored as data.
    """
    names = {f"{c}_folder": F.concat(F.lit("="), F.col(c).cast("string")) for c in columns}
    return df.withColumns(names), list(names)


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path)


def without_stored(fresh: DataFrame, stored: DataFrame, key: tuple[str, ...]) -> DataFrame:
    """Rows whose key isn't stored yet.  Nulls in keys are equal."""
    old = stored.select(*[F.col(c).alias(f"_old_{c}") for c in key])
    return fresh.join(old, reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"_old_{c}")) for c in key]), "left_anti")


class AuditLog:
    """Audit rows of all log families, partitioned by family, log kind and period.

    ``key`` names the columns that identify a row; appends skip rows whose
    key is stored already.  ``period`` is an SQL expression that is the same for
    all copies of a row and grows as time goes on, by default the start's date.
    An append reads the stored keys of its rows' periods only.
    """

    def __init__(self, spark: SparkSession, root: str, schema: str = AUDIT_SCHEMA,
                 key: tuple[str, ...] = AUDIT_KEY, period: str = "to_date(StartDate)"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.key = key
        self.period = period
        self.columns = tuple(f.strip().split(" ")[0] for f in schema.split(","))

    def _stored(self) -> DataFrame:
        return self.spark.read.schema(f"{self.schema}, {PERIOD} string").parquet(self.root)

    def read(self) -> DataFrame:
        if not _exists(self.spark, self.root):
            return self.spark.createDataFrame([], self.schema)
        return self._stored().select(*self.columns)

    def append(self, records: DataFrame) -> None:
        """Append rows whose key is not stored yet.

        Repeats within ``records`` are dropped too, so replays add nothing.
        """
        period = F.coalesce(F.expr(self.period).cast("string"), F.lit("none"))
        fresh = records.select(*self.columns).dropDuplicates(list(self.key)).withColumn(PERIOD, period)
        if _exists(self.spark, self.root):
            # Only the periods' names reach the driver.
            touched = [r[0] for r in fresh.select(PERIOD).distinct().collect()]
            stored = self._stored().filter(F.col(PERIOD).isin(touched)).select(*self.key, PERIOD)
            fresh = without_stored(fresh, stored, (*self.key, PERIOD))
        folders = ("log_family", "log_kind", PERIOD)
        fresh.hint("rebalance", *folders).write.mode("append").partitionBy(*folders).parquet(self.root)


class JdbcAuditLog:
    """Audit rows appended to a database table over JDBC.

    Like :class:`AuditLog`, an append first reads the stored keys (pushed to
    the database as a two-column query) and writes only new rows, so a replay
    adds nothing.  ``options`` carry the driver, user and password.
    """

    def __init__(self, spark: SparkSession, url: str, table: str, options: dict[str, str],
                 key: tuple[str, ...] = AUDIT_KEY, columns: tuple[str, ...] | None = None):
        self.spark = spark
        self.url = url
        self.table = table
        self.options = dict(options)
        self.key = key
        self.columns = columns

    def _reader(self):
        reader = self.spark.read.format("jdbc").option("url", self.url)
        for k, v in self.options.items():
            reader = reader.option(k, v)
        return reader

    def read(self) -> DataFrame:
        return self._reader().option("dbtable", self.table).load()

    def append(self, records: DataFrame) -> None:
        cols = list(self.columns or records.columns)
        fresh = records.select(*cols).dropDuplicates(list(self.key))
        stored = self._reader().option("query", f"SELECT {', '.join(self.key)} FROM {self.table}").load()
        writer = without_stored(fresh, stored, self.key).write.format("jdbc").option("url", self.url)
        for k, v in self.options.items():
            writer = writer.option(k, v)
        writer.option("dbtable", self.table).mode("append").save()


def write_json_lines(lines: DataFrame, root: str) -> DataFrame:
    """Write one text line per (run, slot), in one folder per run, and read them back.

    ``lines`` holds run_id and line.  All earlier lines are replaced, so none of a run that has no lines now stays.
    """
    (lines.select("run_id", "line").hint("rebalance", "run_id").write.mode("overwrite")
     .option("partitionOverwriteMode", "static").partitionBy("run_id").text(root))
    # Without any run there are no folders that Spark could take run ids from.
    back = lines.sparkSession.read.schema("value string").text(root)
    return back.select(
        F.regexp_extract("_metadata.file_path", r"/run_id=(-?\d+)/[^/]*$", 1).cast("bigint").alias("run_id"),
        F.get_json_object("value", "$.slot_id").alias("slot_id"),
        F.col("value").alias("line"),
    )


def write_quarantine(malformed: DataFrame, root: str, runs: DataFrame | None = None) -> DataFrame:
    """Replace the quarantined definitions of the given runs and read the table back.

    ``runs`` (run_id) names the runs whose partitions are replaced; by
    default, the runs in ``malformed``.  Each replaced partition also gets a
    marker row (null reason), so a run with no rejected definitions left
    still replaces what it had; readers drop marker rows.
    """
    cols = malformed.columns
    runs = malformed.select("run_id").distinct() if runs is None else runs.select("run_id").distinct()
    markers = runs.select("run_id", *[F.lit(None).cast(malformed.schema[c].dataType).alias(c)
                                      for c in cols if c != "run_id"])
    rows = malformed.unionByName(markers)
    (rows.repartition("run_id").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("run_id").parquet(root))
    back = malformed.sparkSession.read.schema(malformed.schema).parquet(root)
    return back.filter(F.col("reason").isNotNull()).select(*cols)


def write_partitioned(df: DataFrame, root: str, columns: tuple[str, ...]) -> DataFrame:
    """Write a table partitioned by ``columns``, replacing it whole, and read it back."""
    out, folders = in_folders(df, columns)
    out.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(*folders).parquet(root)
    return df.sparkSession.read.schema(df.schema).parquet(root).select(*df.columns)


def overwrite_table(df: DataFrame, path: str) -> DataFrame:
    """Write a stage table whole and return it read back, lineage cut."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
