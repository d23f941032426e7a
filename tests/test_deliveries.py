"""The versioned store, taking lookups back, and updates from deliveries, against plain loops over the same tables."""

import datetime as dt
import glob
import os
from collections import defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import inputs as I
from slotweave.operators import runs as R
from slotweave.plans import campaigns
from slotweave.plans import queries as q
from slotweave.plans.lookup import LookupPlan
from slotweave.plans.versions import VersionedLookups
from slotweave.sources.inputs import LookupInputs
from slotweave.sources.tables import ParquetTables
from test_campaigns import folder, markets, text, winners  # fixtures and plain loops

DAY = dt.timedelta(days=1)
ROW = "run_id bigint, slot_id string, column_name string, lookup_key string, value string"


def lookup_at(markets, slots, time):
    return {(s.slot_id, c, key): text(row, c) for s in slots for key, row in winners(markets, s, time).items() for c in s.value_cols}


def slots_of(plan):
    found = defaultdict(list)
    for s in campaigns.slots(plan).collect():
        found[s.run_id].append(s)
    return found


def rows_of(df):
    rows = df.collect()
    found = {tuple(r[:-1]): r[-1] for r in rows}
    assert len(found) == len(rows)
    return found


@pytest.fixture
def store(spark, tmp_path):
    return VersionedLookups(spark, str(tmp_path / "store"))


def publish(spark, store, rows, runs):
    batch = store.new_batch()
    store.write(spark.createDataFrame(rows, ROW), batch)
    runs = spark.createDataFrame(runs, I.RUN_SCHEMA)
    store.commit(R.partition_values(runs).join(runs.select("run_id", "started_utc"), "run_id"), batch)


def test_lookups_taken_back(spark, store):
    assert store.read().collect() == []
    runs = [I.run_row(i, started=I.START + i * dt.timedelta(minutes=1)) for i in (1, 2, 3)]
    other = I.run_row(4, cpgn="")
    publish(spark, store, [(1, "s", "c", "k", "old"), (1, "s", "c", None, None), (4, "s", "c", "k", "other")], [runs[0], other])
    # The second run succeeds without any content, and the third replaces it.
    publish(spark, store, [(3, "s", "c", "k", "new")], runs[1:])
    shown = lambda: {tuple(r) for r in store.read().collect()}
    kept = {(4, "s", "c", "k", "other")}
    assert shown() == {(3, "s", "c", "k", "new")} | kept
    ids = lambda *runs: spark.createDataFrame([(r,) for r in runs], "run_id bigint")
    for _ in range(2):
        store.withdraw(ids(3, 3, 99))
        assert shown() == kept
    store.withdraw(ids(2))
    assert shown() == {(1, "s", "c", "k", "old"), (1, "s", "c", None, None)} | kept
    store.withdraw(ids(1, 4))
    assert shown() == set()
    publish(spark, store, [(3, "s", "c", "k", "newer")], runs[2:])
    assert shown() == {(3, "s", "c", "k", "newer")}


def test_readers_see_whole_versions(spark, store):
    publish(spark, store, [(1, "s", "c", "k", "old")], [I.run_row(1)])
    reader = store.read()
    # A publication that stopped: its rows and half a commit are there, without the mark of a complete one.
    store.write(spark.createDataFrame([(1, "s", "c", "k", "half")], ROW), store.new_batch())
    os.makedirs(os.path.join(store.root, "commits", "commit=000000000001-stopped"))
    assert [r.value for r in store.read().collect()] == ["old"]
    publish(spark, store, [(1, "s", "c", "k", "new")], [I.run_row(1)])
    assert [r.value for r in store.read().collect()] == ["new"]
    assert [r.value for r in reader.collect()] == ["old"]


def test_few_keys_are_read_from_few_row_groups(spark, store):
    key = F.sha1(F.col("id").cast("string"))
    rows = spark.range(40_000).select(F.lit(1).alias("run_id"), F.lit("s").alias("slot_id"), F.lit("c").alias("column_name"),
                                      key.alias("lookup_key"), key.alias("value"))
    runs = spark.createDataFrame([I.run_row(1)], I.RUN_SCHEMA)
    hadoop, size = spark.sparkContext._jsc.hadoopConfiguration(), "parquet.block.size"
    hadoop.set(size, str(1 << 17))
    try:
        batch = store.new_batch()
        store.write(rows, batch)
    finally:
        hadoop.unset(size)
    store.commit(R.partition_values(runs).join(runs.select("run_id", "started_utc"), "run_id"), batch)

    wanted = [r.lookup_key for r in rows.limit(2).collect()]
    found = store.read_keys(1, [*wanted, "absent"])
    assert sorted(r.lookup_key for r in found.collect()) == sorted(wanted)
    assert store.read_keys(2, wanted).collect() == []
    plan = found._jdf.queryExecution().toString()
    assert "In(lookup_key" in plan.split("PushedFilters")[1]
    groups = [meta.row_group(i) for path in glob.glob(f"{store.folder('rows', batch)}/run_id=1/*.parquet")
              for meta in [pq.read_metadata(path)] for i in range(meta.num_row_groups)]
    limits = [next(c.statistics for c in map(g.column, range(g.num_columns)) if c.path_in_schema == "lookup_key") for g in groups]
    read = [any(x.min <= k <= x.max for k in wanted) for x in limits]
    assert len(read) >= 10 and sum(read) <= 2


def test_rollback_restores_the_lookup_before(spark, folder, markets):
    plan = LookupPlan(spark, LookupInputs.from_parquet(spark, folder).with_reruns(ParquetTables(spark, folder).table("reruns")))
    started = {r.run_id: dt.datetime.fromtimestamp(r.s / 1e6, dt.timezone.utc) for r in plan.runs.select(
        "run_id", F.unix_micros("started_utc").alias("s")).collect()}
    slots, ok, same = slots_of(plan), {r.run_id for r in plan.ok_runs().collect()}, defaultdict(list)
    for r in R.partition_values(plan.runs).collect():
        if r.run_id in ok:
            same[tuple(r[1:])].append((started[r.run_id], r.run_id))
    want = {}
    for runs in same.values():
        for time, run in sorted(runs)[-2:-1]:
            want |= {(run, *entry): value for entry, value in lookup_at(markets, slots[run], time).items()}
    assert want and rows_of(q.lookup_rollback(spark, folder)) == want
    assert rows_of(q.lookup_rollback(spark, folder)) == want


def test_state_follows_the_tables(spark, tmp_path):
    tables = ParquetTables(spark, str(tmp_path))
    before = tables.state(["t", "absent"])
    spark.range(3).write.parquet(str(tmp_path / "t.parquet"))
    after = tables.state(["t", "absent"])
    assert before != after == tables.state(["t", "absent"])
