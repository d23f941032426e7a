"""Published lookups of which readers always see a whole version, and which can be taken back.

Rows of a published lookup are never changed.  Each publication writes them to a new folder, its batch:

* ``rows/batch=<batch>/run_id=<run>/`` holds the rows of lookups that share nothing,
* ``slots/batch=<batch>/`` and ``content/batch=<batch>/`` hold lookups that share their content: what each run's slots show,
  and each market's content once, however many runs show it,
* ``commits/commit=<number>-<id>/`` says which batch has the lookups of the runs that it published or took back.

A commit counts once Spark has marked its folder as complete, and of each run, its newest commit counts.  So a reader sees
the store as it was before a publication or after it, also while it goes on or after it stopped in the middle.  Jobs may
publish different runs at the same time.  Nothing is deleted here; batches that :meth:`VersionedLookups.versions` doesn't
name can be removed when no reader uses them.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotweave.operators.content import BROADCAST_NEEDS_LIMIT, attach, union_all
from slotweave.operators.history import serves_at
from slotweave.operators.runs import PARTITION_COLUMNS

# Where the content of a slot column comes from.
PLACE = ("table_name", "key_cols", "tpid", "eapid")
SLOTS_SCHEMA = ("run_id bigint, slot_id string, column_name string, table_name string, key_cols array<string>, tpid int, eapid int, "
                "column_lower string, as_of timestamp, batch string")
CONTENT_SCHEMA = ("table_name string, key_cols array<string>, tpid int, eapid int, lookup_key string, row_ord bigint, "
                  "values map<string,string>, valid_from timestamp, valid_to timestamp, batch string")
ROWS_SCHEMA = "slot_id string, column_name string, lookup_key string, value string, batch string, run_id bigint"
# A row without a run says that a batch is complete, with what its writer noted about it.
VERSIONS_SCHEMA = (
    "run_id bigint, env_type string, job_type string, test_type string, launch_date date, locale_name string, "
    "cpgn_type string, started_utc timestamp, batch string, note string, withdrawn boolean, content array<string>"
)


class VersionedLookups:
    """The newest lookup of every run, of which each partition shows that of its latest started run."""

    # Of the runs of a partition, the one with the greatest of these is shown.
    order = ("started_utc", "run_id")

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _commits(self) -> list[str]:
        """Folders of the complete commits, oldest first."""
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.root}/commits/*/_SUCCESS")
        files = path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        return sorted(f.getPath().getParent().getName() for f in files.globStatus(path) or [])

    def _commit(self, versions: DataFrame) -> None:
        done = self._commits()
        number = int(done[-1].removeprefix("commit=").split("-")[0]) + 1 if done else 0
        versions.repartition(1).write.parquet(f"{self.root}/commits/commit={number:012d}-{uuid.uuid4().hex}")

    def versions(self) -> DataFrame:
        """What the newest complete commit of each run says, with the commit's name, and the rows of complete batches."""
        done, schema = self._commits(), f"{VERSIONS_SCHEMA}, commit string"
        if not done:
            return self.spark.createDataFrame([], schema)
        # These folders never change, so the result stays as it is while others publish.
        found = self.spark.read.schema(schema).option("basePath", f"{self.root}/commits").parquet(
            *[f"{self.root}/commits/{name}" for name in done])
        runs = found.where("run_id is not null").groupBy("run_id").agg(F.max_by(F.struct(*found.columns), "commit").alias("r"))
        return runs.select("r.*").unionByName(found.where("run_id is null"))

    def batches(self) -> dict[str, str | None]:
        """All complete batches with their notes, one per publication."""
        return {r.batch: r.note for r in self.versions().where("run_id is null").select("batch", "note").collect()}

    def new_batch(self) -> str:
        return uuid.uuid4().hex

    def folder(self, kind: str, batch: str) -> str:
        """Where a batch keeps its rows, or anything else that its writer needs later."""
        return f"{self.root}/{kind}/batch={batch}"

    def write(self, lookup: DataFrame, batch: str) -> None:
        """Store lookup rows of a batch, which no reader sees before :meth:`commit`.

        Each run's rows are sorted by key for :meth:`read_keys`.
        """
        rows = lookup.select("run_id", "slot_id", "column_name", "lookup_key", "value")
        rows.hint("rebalance", "run_id").sortWithinPartitions("run_id", "lookup_key").write.partitionBy("run_id").parquet(self.folder("rows", batch))

    def write_shared(self, slots: DataFrame, content: DataFrame, batch: str) -> None:
        """Store lookups of a batch that share their content, which no reader sees before :meth:`commit`.

        ``slots`` has what each slot column shows: run_id, slot_id, column_name, the place of its content and
        ``column_lower``; with ``as_of``, only content that served its key at that time.  ``content`` has the rows of
        each place with their ``values``, and ``valid_from`` and ``valid_to`` if they served their keys for some time only.
        Files are sorted by key for :meth:`read_keys`.
        """
        for df, kind, schema in ((slots, "slots", SLOTS_SCHEMA), (content.sortWithinPartitions("lookup_key"), "content", CONTENT_SCHEMA)):
            like = self.spark.createDataFrame([], schema).drop("batch")
            given = [c if c in df.columns else F.lit(None).cast(like.schema[c].dataType).alias(c) for c in like.columns]
            df.select(*given).write.parquet(self.folder(kind, batch))

    def _stored(self, kind: str, schema: str, batches: Iterable[str]) -> DataFrame:
        folders = [self.folder(kind, b) for b in sorted(set(batches))]
        if not folders:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).option("basePath", f"{self.root}/{kind}").parquet(*folders)

    def slots(self, batch: str) -> DataFrame:
        """What the slot columns of a batch show."""
        return self._stored("slots", SLOTS_SCHEMA, [batch])

    def content(self, batches: Iterable[str]) -> DataFrame:
        """The content rows that lookups of these batches share."""
        return self._stored("content", CONTENT_SCHEMA, batches)

    def entry_counts(self, batch: str) -> DataFrame:
        """The number of entries of each lookup in a batch (run_id, entries), if each of its content rows serves a key for good."""
        keys = self.content([batch]).groupBy(*PLACE).agg(F.count(F.lit(1)).alias("n"))
        return self.slots(batch).join(keys, list(PLACE)).groupBy("run_id").agg(F.sum("n").alias("entries"))

    def shared_rows(self, content: dict[str, list[str]], runs: DataFrame | None = None) -> DataFrame:
        """Lookup rows (batch, run_id, slot_id, column_name, lookup_key, value) of batches that share their content.

        ``content`` names for each batch those that hold its content; of a key's rows, the last delivered one counts.
        With ``runs`` (batch, run_id and more), only these runs' rows, with the other columns of ``runs``.
        """
        slots = self._stored("slots", SLOTS_SCHEMA, content)
        count = slots.count()
        if runs is not None:
            slots = slots.join(F.broadcast(runs) if count <= BROADCAST_NEEDS_LIMIT else runs, ["batch", "run_id"])
        salts = int(self.spark.conf.get("spark.sql.shuffle.partitions", "200"))
        whole = [b for b, held in content.items() if held == [b]]
        found = []
        if whole:
            found.append(self.content(whole))
        if len(whole) < len(content):
            # Several batches hold the content, so of each key, the last row is picked before its values are.
            held = self.spark.createDataFrame([(b, h) for b, hs in content.items() if hs != [b] for h in hs], "_reader string, batch string")
            rows = self.content(h for b, hs in content.items() if hs != [b] for h in hs).join(
                F.broadcast(held), "batch").withColumn("batch", F.col("_reader")).drop("_reader")
            last = rows.groupBy("batch", *PLACE, "lookup_key").agg(F.max_by(F.struct("row_ord", "values", "valid_from", "valid_to"), "row_ord").alias("r"))
            found.append(last.select("batch", *PLACE, "lookup_key", "r.*"))
        # Copies of a value come one after the other this way, so that files of lookups stay small.
        values = union_all(found).select(
            "batch", *PLACE, "lookup_key", "row_ord", "valid_from", "valid_to", F.explode("values").alias("column_lower", "value"))
        return attach(slots, values, count, ["batch", *PLACE, "column_lower"], salts).where(serves_at("as_of"))

    def commit(self, runs: DataFrame, batch: str, note: str | None = None, content: list[str] | None = None) -> None:
        """Show the batch's lookups of ``runs`` (run_id, started_utc and the partition values) from now on.

        ``content`` names the batches that hold their content if they share it.  A run without rows in the batch has an
        empty lookup.  Runs that were taken back count again.
        """
        held = F.array(*[F.lit(c) for c in content]) if content else F.lit(None)
        new = runs.select("run_id", *PARTITION_COLUMNS, "started_utc", F.lit(batch).alias("batch"),
                          F.lit(None).cast("string").alias("note"), F.lit(False).alias("withdrawn"), held.cast("array<string>").alias("content"))
        mark = self.spark.createDataFrame([(batch, note)], "batch string, note string")
        self._commit(new.unionByName(mark, allowMissingColumns=True))

    def withdraw(self, runs: DataFrame) -> None:
        """Take back the lookups of ``runs`` (run_id), so that their partitions show the run before them again.

        A partition without such a run is empty.  Taking the same runs back again changes nothing.
        """
        taken = self.versions().join(runs.select("run_id").distinct(), "run_id", "left_semi")
        self._commit(taken.withColumn("withdrawn", F.lit(True)).drop("commit"))

    def newest(self, with_withdrawn: bool = False) -> DataFrame:
        """The run that each partition shows, its batch and the partition's values; with runs taken back, if they should count."""
        runs = self.versions().where("run_id is not null")
        if not with_withdrawn:
            runs = runs.where("withdrawn = false")
        latest = F.max_by(F.struct("run_id", "batch", "content"), F.struct(*self.order))
        return runs.groupBy(*PARTITION_COLUMNS).agg(latest.alias("r")).select("r.*", *PARTITION_COLUMNS)

    def read(self, with_partitions: bool = False) -> DataFrame:
        """What readers see: (run_id, slot_id, column_name, lookup_key, value), and the partition values if asked for."""
        shown = self.newest()
        held = {r.batch: r.content for r in shown.select("batch", "content").distinct().collect()}
        shown = shown.drop("content")
        columns = ["run_id", *(PARTITION_COLUMNS if with_partitions else ()), "slot_id", "column_name", "lookup_key", "value"]
        shared = {b: list(c) for b, c in held.items() if c}
        found = []
        if len(shared) < len(held) or not held:
            found.append(self._stored("rows", ROWS_SCHEMA, held.keys() - shared.keys()).join(shown, ["batch", "run_id"]).select(*columns))
        if shared:
            found.append(self.shared_rows(shared, shown).select(*columns))
        return union_all(found)

    def read_keys(self, run_id: int, keys: Iterable[str]) -> DataFrame:
        """What readers see of a few keys of one run, read from the parts of its files that may hold them."""
        return self.read().where((F.col("run_id") == run_id) & F.col("lookup_key").isin(*keys))


class PublishedLookups(VersionedLookups):
    """Lookups of which each partition shows the one that was published last, whenever its run started."""

    order = ("commit", "run_id")

    def publish(self, lookup: DataFrame, partitions: DataFrame) -> None:
        """Replace the partitions of the given runs with their lookup rows, all at once.

        ``lookup`` holds (run_id, slot_id, column_name, lookup_key, value) for the runs in
        ``partitions`` (run_id plus the partition values), which has at most one run per partition.  A run
        without rows empties its partition.
        """
        batch = self.new_batch()
        self.write(lookup, batch)
        self.commit(partitions.withColumn("started_utc", F.lit(None).cast("timestamp")), batch)

    def publish_shared(self, slots: DataFrame, content: DataFrame, partitions: DataFrame) -> str:
        """Like :meth:`publish`, with lookups that share their content as :meth:`write_shared` takes them; return the batch.

        The batch may hold lookups of other runs too, which no reader sees.
        """
        batch = self.new_batch()
        self.write_shared(slots, content, batch)
        self.commit(partitions.withColumn("started_utc", F.lit(None).cast("timestamp")), batch, content=[batch])
        return batch
