"""Queries without reference SQL, checked by round trips, exact counts and invariants."""

import json
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from compare import norm, spark_rows
from conftest import data_root
from slotweave.operators import tables as T
from slotweave.plans import queries as q
from slotweave.plans.lookup import LookupPlan
from slotweave.sources.inputs import LookupInputs


@pytest.fixture(scope="module")
def folder():
    return os.path.join(data_root(), "sf0.001")


def _close(approx, exact):
    if exact < 100:
        return abs(approx - exact) <= 1
    return abs(approx - exact) <= 0.05 * exact


def test_content_column_inventory(spark, folder):
    got = {(r.table_name, r.column_name): r.data_type for r in q.content_column_inventory(spark, folder).collect()}
    want = {}
    for t in ("offer_content", "hotel_content", "segment_content", "config_loyalty"):
        for f in spark.read.parquet(os.path.join(folder, f"{t}.parquet")).schema.fields:
            want[(t, f.name.lower())] = f.dataType.simpleString()
    assert got == want
    assert got[("offer_content", "price")] == "decimal(12,2)"


def test_job_audit_rows(spark, folder):
    plan = LookupPlan(spark, LookupInputs.from_parquet(spark, folder))
    rows = q.job_audit_rows_query(spark, folder).collect()
    status = {r.run_id: r.status for r in plan.summary().collect()}
    counts = Counter(r.run_id for r in plan.successful_lookup.select("run_id").collect())
    by_run = {}
    for r in rows:
        by_run.setdefault(r.run_id, []).append(r)
    assert set(by_run) == set(status)
    for run_id, steps in by_run.items():
        kinds = [s.row_kind for s in sorted(steps, key=lambda s: s.step_no)]
        assert kinds[0] == "job_started"
        if status[run_id] == "ok":
            assert kinds[-2:] == ["job_finished", "job_ended"]
            finished = next(s for s in steps if s.row_kind == "job_finished")
            assert finished.RowCounts == counts[run_id]
        else:
            assert kinds[-2:] == ["job_error_detail", "job_error_central"]
            assert sum(1 for s in steps if s.IsComplete == 0) == 3


def test_content_lookup_run_returns_its_build_rows(spark, folder):
    plan = LookupPlan(spark, LookupInputs.from_parquet(spark, folder))
    ok = [r.run_id for r in plan.summary().filter("status = 'ok'").orderBy("run_id").limit(1).collect()]
    got = q.content_lookup_run(spark, folder, ok[0])
    want = plan.build_lookup.filter(F.col("run_id") == ok[0]).drop("run_id")
    assert spark_rows(got) == spark_rows(want)
    bad = [r.run_id for r in plan.summary().filter("status <> 'ok'").orderBy("run_id").limit(1).collect()]
    assert q.content_lookup_run(spark, folder, bad[0]).count() == 0


def test_append_audit_twice_adds_nothing(spark, folder):
    first = spark_rows(q.append_audit(spark, folder))
    assert spark_rows(q.append_audit(spark, folder)) == first
    assert sum(first.values()) == len(first)


def test_first_value_fails_on_empty_input(spark):
    empty = spark.createDataFrame([], "id int, process_name string")
    with pytest.raises(Exception, match="no rows"):
        T.first_value(empty, "process_name", "id").collect()
    one = spark.createDataFrame([(2, None), (1, None), (3, "c")], "id int, process_name string")
    assert [norm(r.value) for r in T.first_value(one, "process_name", "id").collect()] == [None]


def test_scans_reject_unknown_tables(spark, folder):
    with pytest.raises(ValueError):
        q.jdbc_scan_table(spark, folder, "no_such_table")
    with pytest.raises(ValueError):
        q.jdbc_scan_linked(spark, folder, "hotel_content")


def test_lookup_plan_stays_in_the_jvm_and_prunes(spark, folder):
    df = q.build_lookup(spark, folder)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "EvalPython" not in plan and "ArrowEvalPython" not in plan
    offer_scan = [line for line in plan.split("\n") if "offer_content.parquet" in line]
    assert offer_scan and all("PushedFilters: [In(tpid" in line for line in offer_scan)
    hotel_scan = [line for line in plan.split("\n") if "hotel_content.parquet" in line]
    assert hotel_scan and all("country_code" not in line.split("ReadSchema")[1] for line in hotel_scan)
