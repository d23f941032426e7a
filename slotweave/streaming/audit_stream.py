"""Keep the routed audit logs up to date from a stream of step events.

Events arrive as Parquet files, late and repeated.  Each micro-batch is
expanded into audit rows and appended through :class:`AuditLog`, which
skips rows already stored.  That makes the sink idempotent, so:

* a repeated delivery, in the same batch or any later one, adds nothing;
* an event arriving days late still produces its rows, because nothing is
  dropped by a watermark;
* after a stop, the query resumes from its checkpoint, and a batch that was
  written but not yet committed is replayed without doubling rows.

The per-batch anti-join reads only the log's keys of the days that the batch has events of.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from slotweave.operators.audit import audit_records, expand_audit
from slotweave.operators.runs import resolve_process
from slotweave.plans.sinks import AuditLog


def run_audit_stream(
    spark: SparkSession,
    events: DataFrame,
    runs: DataFrame,
    process_config: DataFrame,
    log_root: str,
    checkpoint: str,
    available_now: bool = True,
):
    """Start (and with ``available_now`` finish) the audit stream.

    Returns the streaming query; the log is read with ``AuditLog.read``.
    """
    log = AuditLog(spark, log_root)
    process = resolve_process(runs, process_config)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        log.append(audit_records(expand_audit(batch, runs), process))

    writer = events.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query
