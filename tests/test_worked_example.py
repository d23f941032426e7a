"""The lookup of a two-variable module, and how each check changes it."""

import random
import re

import pyarrow.parquet as pq

from inputs import make_inputs, run_row, worked_example_definitions
from slotweave.operators.content import Shape, winning_values
from slotweave.plans.lookup import LookupPlan

EXPECTED = {
    ("7hotelscitylocale1", "name", "Romeen_us", "H2"),  # lower-cased locale, last row wins
    ("7hotelscitylocale1", "name", "Romefr_ca", "H3"),  # no locale filter
    ("7hotelscitylocale1", "name", None, "H4"),  # null key part gives the null key
    ("7hotelsab2", "name", "123", "H3"),  # (1, 23) and (12, 3) collide; row 3 is later
    ("7hotelsab2", "name", "45", "H2"),
    ("7hotelsab2", "name", "67", "H4"),
}


def lookup_rows(plan):
    return {(r.slot_id, r.column_name, r.lookup_key, r.value) for r in plan.build_lookup.collect()}


def status_of(plan, run_id=1):
    return {r.run_id: r.status for r in plan.summary().collect()}[run_id]


def test_worked_example(spark):
    plan = LookupPlan(spark, make_inputs(spark, worked_example_definitions()))
    assert lookup_rows(plan) == EXPECTED
    assert status_of(plan) == "ok"


def test_no_market(spark):
    defs = [(1, 7, p, s, t, None, e, o) for (_, _, p, s, t, _, e, o) in worked_example_definitions()]
    plan = LookupPlan(spark, make_inputs(spark, defs))
    assert status_of(plan) == "no_market"
    assert lookup_rows(plan) == set()


def test_unregistered_table(spark):
    plan = LookupPlan(spark, make_inputs(spark, worked_example_definitions(), registry=(("other", "MAIN", 1),)))
    assert status_of(plan) == "unserved"
    problems = {(r.table_name, r.problem) for r in plan.missing.collect()}
    assert problems == {("hotels", "unregistered")}
    assert lookup_rows(plan) == set()


def test_missing_column_fails_all_or_nothing(spark):
    defs = worked_example_definitions() + [(1, 8, 1, "m|hotels.a", "%%hotels.stars%%", 1, 0, 30)]
    plan = LookupPlan(spark, make_inputs(spark, defs))
    summary = {r.run_id: r for r in plan.summary().collect()}[1]
    assert (summary.status, summary.failed_specs, summary.failed_tables) == ("unserved", 1, "hotels")
    assert lookup_rows(plan) == set()
    assert {(r.slot_id, r.lookup_key) for r in plan.attach_content.collect()} >= {("7hotelsab2", "123")}


def test_malformed_definition_fails_run(spark):
    defs = worked_example_definitions() + [(1, 9, 1, "m|hotels.a;", "%%hotels.name%%", 1, 0, 40)]
    plan = LookupPlan(spark, make_inputs(spark, defs))
    assert {r.reason for r in plan.malformed.collect()} == {"bad_key"}
    assert status_of(plan) == "malformed"
    assert lookup_rows(plan) == set()


def test_no_process(spark):
    plan = LookupPlan(spark, make_inputs(spark, worked_example_definitions(), runs=[run_row(locale="de_de")]))
    assert status_of(plan) == "no_process"
    assert lookup_rows(plan) == EXPECTED  # the lookup itself can be built
    assert plan.successful_lookup.count() == 0


def test_later_spec_replaces_slot(spark):
    defs = worked_example_definitions() + [(1, 7, 2, "m|hotels.a;hotels.b|v2", "%%hotels.city%%", 1, 0, 50)]
    plan = LookupPlan(spark, make_inputs(spark, defs))
    rows = lookup_rows(plan)
    assert {r[1] for r in rows if r[0] == "7hotelsab2"} == {"city"}
    lost = plan.overwritten.collect()
    assert [(r.value_cols, r.winner_spec_ord, r.lost_cols) for r in lost] == [(["name"], 50, ["name"])]


def test_backup_snapshot(spark):
    backup = worked_example_definitions() + [(1, 7, 3, "m|hotels.a", "%%hotels.city%%", 1, 0, 60)]
    plan = LookupPlan(spark, make_inputs(spark, worked_example_definitions(), runs=[run_row(flag="1")],
                                         backup=backup))
    assert "7hotelsa3" in {r[0] for r in lookup_rows(plan)}
    plan = LookupPlan(spark, make_inputs(spark, worked_example_definitions(), runs=[run_row(flag=" 1")],
                                         backup=backup))
    assert "7hotelsa3" not in {r[0] for r in lookup_rows(plan)}


def test_run_identity_checks(spark):
    runs = [
        run_row(1), run_row(2, job="qa"), run_row(3, job="test", test="SMOKE", run_date="2026-01-01"),
        run_row(4, job="test", test="MANUAL", run_date="2026/01/11"), run_row(5, locale="en"),
        run_row(6, job="test", test="BACKUP", run_date="2026-01-11"),
    ]
    defs = [d for i in range(1, 7) for d in worked_example_definitions(i)]
    plan = LookupPlan(spark, make_inputs(spark, defs, runs=runs))
    reasons = {r.run_id: r.reason for r in plan.identity.collect()}
    assert reasons == {1: None, 2: "bad_job_type", 3: "bad_test_type", 4: "bad_run_date", 5: "bad_locale", 6: None}
    statuses = {r.run_id: r.status for r in plan.summary().collect()}
    assert statuses == {1: "ok", 2: "invalid_identity", 3: "invalid_identity", 4: "invalid_identity",
                        5: "invalid_identity", 6: "ok"}


def test_long_texts_are_not_sorted_to_find_winners(spark):
    inputs = make_inputs(spark, worked_example_definitions())
    shape = Shape("hotels", ("city",), None, ("name",))
    found = winning_values(inputs.main.table("hotels"), [shape])
    assert {(r.tpid, r.lookup_key): r.value for r in found.collect()} == {(1, "Rome"): "H3", (1, None): "H4", (2, "Oslo"): "H5"}
    assert "SortAggregate" not in found._jdf.queryExecution().executedPlan().toString()


def many_runs_with_long_names(spark, runs, names):
    """Runs of one market that show the same long names, which are random digits made up for the test; rows of markets alternate."""
    digits = random.Random(1)
    hotels = [(n, 1 + n % 2, 0, "en_US", f"city {n}", 1, n, digits.randbytes(500).hex()) for n in range(2 * names)]
    definitions = [(r, 7, 1, "m|hotels.city", "%%hotels.name%%", 1, 0, 10) for r in range(runs)]
    return make_inputs(spark, definitions, runs=[run_row(r) for r in range(runs)], hotels=hotels)


def stored_files(folder):
    return [pq.ParquetFile(f).metadata for f in folder.glob("*.parquet")]


def test_files_of_projected_content_hold_shared_texts_once(spark, tmp_path):
    rows = LookupPlan(spark, many_runs_with_long_names(spark, 60, 6000)).project_content()
    rows.coalesce(2).write.parquet(str(tmp_path / "rows"))
    files = stored_files(tmp_path / "rows")
    assert sum(f.num_rows for f in files) == 60 * 6000
    columns = [f.row_group(g).column(c) for f in files for g in range(f.num_row_groups) for c in range(f.num_columns)]
    assert sum(c.total_compressed_size for c in columns if c.path_in_schema == "value") < 1.2 * 1000 * 6000
