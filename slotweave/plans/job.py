"""The lookup job: check, build, publish and audit, for one run or all runs.

Every step reads what the previous one wrote or re-derives it from the
inputs, and every write is idempotent (see :mod:`slotweave.plans.sinks`),
so a stopped job is resumed by running it again with the same arguments.
"""

from __future__ import annotations

import time
from collections.abc import Mapping
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from slotweave.functions.timezones import PACIFIC, utc_to_zone
from slotweave.operators import runs as R
from slotweave.operators.content import BROADCAST_NEEDS_LIMIT
from slotweave.plans.lookup import LOOKUP_COLUMNS, LookupPlan
from slotweave.plans.sinks import AuditLog, JdbcAuditLog, overwrite_table, write_quarantine
from slotweave.plans.versions import PublishedLookups
from slotweave.sources.inputs import LookupInputs

JOB_AUDIT_SCHEMA = (
    "run_id bigint, step_no int, log_family string, log_kind string, row_kind string, SourceName string, "
    "SourceID int, IsComplete int, Status string, StartDate timestamp_ntz, EndDate timestamp_ntz, "
    "ErrorMessage string, RowCounts bigint, FilePath string"
)
# A step that ends otherwise than before, or fails for another reason, is a row of its own.
JOB_AUDIT_KEY = ("run_id", "row_kind", "IsComplete", "ErrorMessage")
# A run's rows may be written again on any day, so the log is cut by run numbers, which grow with time.
JOB_AUDIT_PERIOD = "run_id div 1000"
COUNTS_SCHEMA = "run_id bigint, entries bigint"
TABLE_PROBLEMS = ("unregistered", "undelivered")


@dataclass(frozen=True)
class JobPaths:
    """Where a job keeps its outputs and state."""

    published: str
    audit: str
    quarantine: str
    stage: str

    @classmethod
    def under(cls, root: str) -> JobPaths:
        root = root.rstrip("/")
        return cls(f"{root}/published", f"{root}/job_audit", f"{root}/quarantine", f"{root}/stage")


def latest_per_partition(status: DataFrame, runs: DataFrame) -> DataFrame:
    """For successful runs: partition values and the run each partition keeps.

    Runs sharing all six values (nulls equal) share a partition; the latest
    ``started_utc`` wins, ties by the greatest run id.
    """
    parts = R.partition_values(runs).join(status.filter(F.col("status") == "ok").select("run_id"), "run_id")
    started = runs.select("run_id", "started_utc")
    w = Window.partitionBy(*R.PARTITION_COLUMNS).orderBy(F.col("started_utc").desc(), F.col("run_id").desc())
    return (
        parts.join(started, "run_id")
        .withColumn("kept_run_id", F.first("run_id").over(w))
        .drop("started_utc")
    )


def _step(no: int, kind: str, ok: Column, problem: Column | None = None, count: Column | None = None) -> Column:
    return F.struct(
        F.lit(no).alias("step_no"), F.lit(kind).alias("row_kind"), F.lit("detail").alias("log_kind"),
        ok.cast("int").alias("IsComplete"), F.when(ok, F.lit("ok")).otherwise(F.lit("failed")).alias("Status"),
        F.when(~ok, problem if problem is not None else F.lit(None)).cast("string").alias("ErrorMessage"),
        (count if count is not None else F.lit(0)).cast("bigint").alias("RowCounts"),
    )


def job_audit_rows(plan: LookupPlan, entry_counts: DataFrame | None = None,
                   times: Mapping[str, tuple[float, float]] | None = None) -> DataFrame:
    """Audit rows the lookup job writes for each run.

    Steps, in order: job started, parameter check, definitions check,
    content import, content check, job finished, job ended.  A run stops at
    its first failing step, which is followed by a job-level error row in
    the detail log and one in the central log.  ``RowCounts`` of the
    finishing row is the number of lookup rows published, which ``entry_counts``
    (run_id, entries) tells.  ``ErrorMessage`` names the problem: a status or
    reason code and the tables concerned.

    ``times`` has the begin and end of each step in epoch seconds, by row kind.
    Steps without one are timed at the run's start.
    """
    missing = plan.missing
    problems = missing.groupBy("run_id").agg(
        F.array_join(F.array_sort(F.collect_set(F.when(F.col("problem").isin(*TABLE_PROBLEMS), F.col("table_name")))),
                     "#").alias("_import_tables"),
        F.array_join(F.array_sort(F.collect_list(F.when(F.col("problem") == "missing_column", F.col("table_name")))),
                     "#").alias("_check_tables"),
    )
    if entry_counts is None:
        entry_counts = plan.successful_lookup.groupBy("run_id").agg(F.count(F.lit(1)).alias("entries"))
    counts = entry_counts.select("run_id", F.col("entries").alias("_rows"))
    runs = plan.runs.select("run_id", "started_utc", R.log_family().alias("log_family"))
    s = (
        plan.status.join(runs, "run_id")
        .join(plan.identity.select("run_id", F.col("reason").alias("_identity")), "run_id")
        .join(problems, "run_id", "left")
        .join(counts, "run_id", "left")
    )
    status = F.col("status")
    params_ok = ~status.isin("invalid_identity", "no_process")
    defs_ok = params_ok & ~status.isin("no_market", "malformed")
    import_ok = defs_ok & F.coalesce(F.col("_import_tables"), F.lit("")).eqNullSafe(F.lit(""))
    check_ok = status == "ok"
    steps = [
        _step(1, "job_started", F.lit(True)),
        _step(2, "parameter_check", params_ok, F.concat_ws(": ", status, "_identity")),
        F.when(params_ok, _step(3, "definitions_check", defs_ok, status)),
        F.when(defs_ok, _step(4, "content_import", import_ok, F.concat(F.lit("tables not served: "), "_import_tables"))),
        F.when(import_ok, _step(5, "content_check", check_ok, F.concat(F.lit("columns missing in: "), "_check_tables"))),
        F.when(check_ok, _step(6, "job_finished", F.lit(True), count=F.coalesce(F.col("_rows"), F.lit(0)))),
        F.when(check_ok, _step(7, "job_ended", F.lit(True))),
    ]
    failure = R.failure_status(F.col("log_family"))
    # The first step that failed has the reason.
    reason = F.concat_ws(": ", status, F.get(F.filter(F.array(*steps), lambda r: r["IsComplete"] == 0), 0)["ErrorMessage"])
    error_rows = [
        F.when(~check_ok, F.struct(
            F.lit(8 + i).alias("step_no"), F.lit(kind).alias("row_kind"), F.lit(log_kind).alias("log_kind"),
            F.lit(0).alias("IsComplete"), failure.alias("Status"), reason.alias("ErrorMessage"),
            F.lit(0).cast("bigint").alias("RowCounts")))
        for i, (kind, log_kind) in enumerate((("job_error_detail", "detail"), ("job_error_central", "central")))
    ]
    all_rows = F.filter(F.array(*steps, *error_rows), lambda r: r.isNotNull())
    def at(end: int) -> Column:
        taken = [x for kind, period in (times or {}).items() for x in (F.lit(kind), F.lit(period[end]))]
        known = F.timestamp_seconds(F.create_map(*taken)[F.col("row_kind")]) if taken else F.lit(None)
        return utc_to_zone(F.coalesce(known, F.col("started_utc")), PACIFIC)

    return s.select("run_id", "log_family", "process_id", "process_name", "started_utc", F.inline(all_rows)).select(
        "run_id", "step_no", "log_family", "log_kind", "row_kind",
        F.col("process_name").alias("SourceName"), F.col("process_id").cast("int").alias("SourceID"),
        "IsComplete", "Status", at(0).alias("StartDate"), at(1).alias("EndDate"), "ErrorMessage", "RowCounts",
        F.lit(None).cast("string").alias("FilePath"),
    )


class LookupJob:
    """Runs the lookup job over ``inputs`` and keeps its state under ``paths``.

    Audit rows go to files under ``paths``, or to ``audit`` if one is given, such
    as a :class:`~slotweave.plans.sinks.JdbcAuditLog` with the key ``JOB_AUDIT_KEY``.
    """

    def __init__(self, spark: SparkSession, inputs: LookupInputs, paths: JobPaths,
                 audit: AuditLog | JdbcAuditLog | None = None):
        self.spark = spark
        self.inputs = inputs
        self.paths = paths
        self.store = PublishedLookups(spark, paths.published)
        self.audit = audit or AuditLog(spark, paths.audit, JOB_AUDIT_SCHEMA, JOB_AUDIT_KEY, JOB_AUDIT_PERIOD)

    @staticmethod
    def _times(began: float, checked: float, published: float) -> dict[str, tuple[float, float]]:
        """When the steps of a job ran: all checks are one pass over the definitions, publishing is another."""
        checks = dict.fromkeys(("parameter_check", "definitions_check", "content_import", "content_check"), (began, checked))
        ends = dict.fromkeys(("job_ended", "job_error_detail", "job_error_central"), (published, published))
        return {"job_started": (began, began), **checks, "job_finished": (checked, published), **ends}

    def _quarantine(self, plan: LookupPlan) -> None:
        write_quarantine(plan.malformed, self.paths.quarantine, plan.runs)

    def run_one(self, run_id: int) -> DataFrame:
        """Run the job for one campaign run; return its lookup rows.

        A failed run returns no rows and publishes nothing.
        """
        began = time.time()
        runs = self.inputs.runs.filter(F.col("run_id") == F.lit(run_id))
        plan = LookupPlan(self.spark, replace(self.inputs, runs=runs))
        found = plan.status.select("status").collect()
        if not found:
            raise ValueError(f"run {run_id} is not in the runs table")
        ok, checked = found[0].status == "ok", time.time()
        self._quarantine(plan)
        lookup = plan.build_lookup
        if ok:
            staged = overwrite_table(lookup, f"{self.paths.stage}/run_{run_id}")
            self.store.publish(staged, R.partition_values(runs))
            lookup = staged
        counts = lookup.groupBy("run_id").agg(F.count(F.lit(1)).alias("entries")) if ok else self.spark.createDataFrame([], COUNTS_SCHEMA)
        self.audit.append(job_audit_rows(plan, counts, self._times(began, checked, time.time())))
        cols = ["slot_id", "column_name", "lookup_key", "value"]
        if not ok:
            lookup = self.spark.createDataFrame([], "slot_id string, column_name string, lookup_key string, value string")
        plan.release()
        return lookup.select(*cols)

    def run_all(self) -> DataFrame:
        """Run the job for every run; return the lookup rows of successful runs.

        The store gets each market's content once, with what each run's slots
        show of it; the returned rows are read back from there.  Runs whose
        partition a later run replaces are stored with the others, but no
        reader of the store sees them.
        """
        return self._run_all(with_replaced=True)

    def publish_all(self) -> DataFrame:
        """Run the job for every run, without the lookups of runs that a later run replaces.

        Returns the published rows.  The audit log says that replaced runs published none.
        """
        return self._run_all(with_replaced=False)

    def with_sources(self, lookup: DataFrame) -> DataFrame:
        """Lookup rows with ``source``, the database that their slot's table is read from."""
        plan = LookupPlan(self.spark, self.inputs)
        names = F.create_map(*[F.lit(x) for t in plan.inputs.delivered for x in (t, plan.source_of(t))]).cast("map<string,string>")
        slots = plan.winners.select("run_id", "slot_id", names[F.col("table_name")].alias("source"))
        # A lookup has many rows per slot, which stay where they are if the slots are few enough to be sent to them.
        return lookup.join(F.broadcast(slots) if slots.count() <= BROADCAST_NEEDS_LIMIT else slots, ["run_id", "slot_id"])

    def _run_all(self, with_replaced: bool) -> DataFrame:
        began = time.time()
        plan = LookupPlan(self.spark, self.inputs)
        self._quarantine(plan)
        status = overwrite_table(plan.status.select(
            "run_id", "status", "slots", "failed_specs", "failed_tables"), f"{self.paths.stage}/status")
        kept = overwrite_table(latest_per_partition(status, self.inputs.runs), f"{self.paths.stage}/partitions")
        checked = time.time()
        winners = kept.filter(F.col("run_id") == F.col("kept_run_id")).drop("kept_run_id")
        wanted = kept if with_replaced else winners
        slots = plan.needs(buildable_only=True).join(wanted.select("run_id"), "run_id", "left_semi")
        batch = self.store.publish_shared(slots, plan.winning_rows(plan.shapes(slots)[0]), winners)
        self.audit.append(job_audit_rows(plan, self.store.entry_counts(batch), self._times(began, checked, time.time())))
        plan.release()
        return self.store.shared_rows({batch: [batch]}).select(*LOOKUP_COLUMNS)
