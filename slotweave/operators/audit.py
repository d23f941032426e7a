"""Audit rows: step events expanded and routed to the run's log family.

Every run writes to a *detail* log and a *central* log of its family
(production, backup or live test).  A successful step gives one detail row;
a failed step gives its own row plus a job-level error row in both logs,
timed from the start of the run.  Rows carry the fixed nine-field audit
schema with times as US Pacific wall-clock time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotweave.functions.timezones import PACIFIC, utc_to_zone
from slotweave.operators.runs import failure_status, log_family

AUDIT_KEY = ("event_id", "row_kind")
AUDIT_COLUMNS = (
    "event_id", "log_family", "log_kind", "row_kind",
    "SourceName", "SourceID", "IsComplete", "Status", "StartDate", "EndDate", "ErrorMessage", "RowCounts", "FilePath",
)
AUDIT_SCHEMA = (
    "event_id bigint, log_family string, log_kind string, row_kind string, SourceName string, SourceID int, "
    "IsComplete int, Status string, StartDate timestamp_ntz, EndDate timestamp_ntz, ErrorMessage string, "
    "RowCounts int, FilePath string"
)
# Error message of the job-level rows a failed step adds.
JOB_ERROR_MESSAGE = "Error"


def _row(kind: str, log_kind: str, status: Column, is_complete: Column, error: Column, count: Column,
         start: Column, end: Column) -> Column:
    return F.struct(
        F.lit(kind).alias("row_kind"), F.lit(log_kind).alias("log_kind"), status.alias("status"),
        is_complete.cast("int").alias("is_complete"), error.cast("string").alias("error_message"),
        count.cast("bigint").alias("row_count"), start.alias("start_utc"), end.alias("end_utc"),
    )


def expand_audit(events: DataFrame, runs: DataFrame) -> DataFrame:
    """Audit rows of each distinct step event, with its run.

    Repeated deliveries of an event are copies, so one is kept.
    """
    run_cols = runs.select(
        "run_id", log_family().alias("log_family"), F.col("started_utc").alias("_run_start"),
    ).withColumn("_failure", failure_status(F.col("log_family")))
    ev = events.dropDuplicates(["event_id"]).join(run_cols, "run_id", "left")
    step = _row("step", "detail", F.col("step"), F.col("is_complete"), F.col("error_message"),
                F.col("row_count"), F.col("start_utc"), F.col("end_utc"))
    job_error = [
        _row(kind, log_kind, F.col("_failure"), F.lit(0), F.lit(JOB_ERROR_MESSAGE), F.lit(0),
             F.col("_run_start"), F.col("end_utc"))
        for kind, log_kind in (("job_error_detail", "detail"), ("job_error_central", "central"))
    ]
    rows = F.when(F.col("is_complete") == F.lit(0), F.array(step, *job_error)).otherwise(F.array(step))
    return ev.select("event_id", "run_id", "log_family", F.inline(rows)).select(
        "event_id", "run_id", "row_kind", "log_family", "log_kind", "status", "is_complete", "error_message",
        "row_count", "start_utc", "end_utc",
    )


def audit_records(expanded: DataFrame, process: DataFrame) -> DataFrame:
    """Expanded rows in the nine-field audit schema, keyed by event and kind."""
    proc = process.select("run_id", "process_id", "process_name")
    return expanded.join(proc, "run_id", "left").select(
        "event_id", "log_family", "log_kind", "row_kind",
        F.col("process_name").alias("SourceName"),
        F.col("process_id").cast("int").alias("SourceID"),
        F.col("is_complete").cast("int").alias("IsComplete"),
        F.col("status").alias("Status"),
        utc_to_zone("start_utc", PACIFIC).alias("StartDate"),
        utc_to_zone("end_utc", PACIFIC).alias("EndDate"),
        F.col("error_message").alias("ErrorMessage"),
        F.col("row_count").cast("int").alias("RowCounts"),
        F.lit(None).cast("string").alias("FilePath"),
    )
