"""Streams survive restarts, late files and repeated deliveries."""

import os
import random
import tempfile

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from compare import spark_rows
from conftest import data_root
from slotweave.operators import audit as A
from slotweave.operators import runs as R
from slotweave.plans.sinks import AuditLog
from slotweave.plans import queries as q
from slotweave.sources.inputs import LookupInputs
from slotweave.sources.tables import ParquetTables
from slotweave.streaming.audit_stream import run_audit_stream
from slotweave.streaming.latest_content import LatestTable, latest_per_key, run_latest_stream


def _split(table, parts, seed):
    """Shuffle the rows, cut them into ``parts`` files and repeat a few rows in later files."""
    rng = random.Random(seed)
    idx = list(range(table.num_rows))
    rng.shuffle(idx)
    chunks = [idx[i::parts] for i in range(parts)]
    for i in range(1, parts):
        chunks[i] += rng.sample(chunks[i - 1], min(5, len(chunks[i - 1])))
    return [table.take(c) for c in chunks]


def test_audit_stream_matches_batch_across_restarts(spark):
    folder = os.path.join(data_root(), "sf0.001")
    inputs = LookupInputs.from_parquet(spark, folder)
    events = pq.read_table(os.path.join(folder, "step_events.parquet"))
    root, state = tempfile.mkdtemp(prefix="events-"), tempfile.mkdtemp(prefix="audit-")
    feed = os.path.join(root, "step_events.parquet")
    os.mkdir(feed)
    chunks = _split(events, 3, seed=7)

    def run():
        stream = ParquetTables(spark, root).stream("step_events", max_files_per_trigger=1)
        run_audit_stream(spark, stream, inputs.runs, inputs.process_config, f"{state}/log", f"{state}/ckpt")

    pq.write_table(chunks[0], f"{feed}/part-0.parquet")
    pq.write_table(chunks[1], f"{feed}/part-1.parquet")
    run()
    pq.write_table(chunks[2], f"{feed}/part-2.parquet")  # late file with repeats of earlier rows
    run()
    run()  # a restart with nothing new changes nothing
    got = spark_rows(AuditLog(spark, f"{state}/log").read())
    process = R.resolve_process(inputs.runs, inputs.process_config)
    expected = spark_rows(A.audit_records(A.expand_audit(inputs.step_events, inputs.runs), process).select(*AuditLog(spark, "x").columns))
    assert got == expected


def test_latest_content_stream_keeps_greatest_row_ord(spark):
    folder = os.path.join(data_root(), "sf0.001")
    offers = pq.read_table(os.path.join(folder, "offer_content.parquet"))
    order = sorted(range(offers.num_rows), key=lambda i: -offers.column("row_ord")[i].as_py())
    newest_first = offers.take(order)  # later files carry older rows
    feed, state = tempfile.mkdtemp(prefix="offers-"), tempfile.mkdtemp(prefix="latest-")
    n = newest_first.num_rows
    parts = [newest_first.slice(0, n // 3), newest_first.slice(n // 3, n // 3),
             newest_first.slice(2 * (n // 3)), newest_first.slice(0, 10)]
    schema = spark.read.parquet(os.path.join(folder, "offer_content.parquet")).schema
    table = LatestTable(spark, f"{state}/table", ["tpid", "eapid", "offer_id"])

    def run():
        rows = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(feed)
        run_latest_stream(spark, rows, table, f"{state}/ckpt")

    for i, part in enumerate(parts):
        pq.write_table(part, f"{feed}/part-{i}.parquet")
        if i % 2 == 1:
            run()
    run()
    batch = latest_per_key(spark.read.parquet(os.path.join(folder, "offer_content.parquet")),
                           ["tpid", "eapid", "offer_id"])
    cols = ["tpid", "eapid", "offer_id", "row_ord", "dest_id", "locale", "brand", "title", "price", "updated_utc"]
    assert spark_rows(table.read(schema).select(*cols)) == spark_rows(batch.select(*cols))
    # A batch that stopped after writing is replayed: its own folder is replaced, all other rows stay.
    # This batch also takes in all rows before it, so reading needs no other folder.
    before = spark_rows(table.read(schema).select(*cols))
    table.add(spark.createDataFrame([], schema), 99)
    table.add(spark.read.schema(schema).parquet(f"{feed}/part-0.parquet"), 99)
    assert spark_rows(table.read(schema).select(*cols)) == before
    files = table._stored(schema).select(F.input_file_name()).distinct().collect()
    assert files and all("_batch=99" in f for f, in files)


def test_streams_read_tables_stored_as_folders(spark):
    folder, several = os.path.join(data_root(), "sf0.001"), tempfile.mkdtemp(prefix="tables-")
    for name in ("runs", "process_config", "var_defs", "var_defs_backup", "content_registry", "step_events", "offer_content"):
        table = spark.read.parquet(os.path.join(folder, f"{name}.parquet"))
        table.repartition(3).write.parquet(os.path.join(several, f"{name}.parquet"))
    for query in (q.audit_log_stream, q.content_latest_stream):
        rows = spark_rows(query(spark, several))
        assert rows and rows == spark_rows(query(spark, folder))
