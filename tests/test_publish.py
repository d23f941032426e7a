"""Publishing: partition replacement, idempotent reruns and failed runs."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from compare import spark_rows
from inputs import make_inputs, run_row, worked_example_definitions
from slotweave.operators import runs as R
from slotweave.plans.job import JobPaths, LookupJob
from slotweave.plans.lookup import LookupPlan
from slotweave.plans.sinks import write_json_lines, write_partitioned
from slotweave.plans.versions import PublishedLookups
from slotweave.sources.jdbc import BalancedSplit, JdbcTables, RangeSplit
from slotweave.sources.tables import FrameTables, ParquetTables

LOOKUP = "run_id bigint, slot_id string, column_name string, lookup_key string, value string"


def _parts(spark, rows):
    return spark.createDataFrame(rows, "run_id bigint, env_type string, job_type string, test_type string, "
                                       "launch_date date, locale_name string, cpgn_type string")


def test_publish_replaces_only_own_partition(spark):
    store = PublishedLookups(spark, tempfile.mkdtemp(prefix="publish-"))
    day = dt.date(2026, 1, 6)
    p1 = (1, "prod", "prod", None, day, "en_us", "promo")
    p2 = (2, "uat", "test", "MANUAL", day, "en_us", "promo")
    lookup = spark.createDataFrame([(1, "s", "c", "k1", "v1"), (1, "s", "c", None, "v0"), (2, "s", "c", "k", None)],
                                   LOOKUP)
    store.publish(lookup, _parts(spark, [p1, p2]))
    first = spark_rows(store.read(with_partitions=True))
    assert sum(first.values()) == 3
    store.publish(lookup, _parts(spark, [p1, p2]))
    assert spark_rows(store.read(with_partitions=True)) == first, "publishing again changes nothing"
    # A later run with the identity of run 1 and an empty lookup empties that partition only.
    store.publish(spark.createDataFrame([], LOOKUP), _parts(spark, [(3,) + p1[1:]]))
    rows = store.read(with_partitions=True).collect()
    assert [(r.env_type, r.lookup_key) for r in rows] == [("uat", "k")]
    assert {r.run_id for r in store.newest().collect()} == {2, 3}


def test_run_one_publishes_success_and_keeps_output_on_failure(spark):
    root = tempfile.mkdtemp(prefix="job-")
    defs = worked_example_definitions(1) + worked_example_definitions(2)
    runs = [run_row(1), run_row(2, started=dt.datetime(2026, 1, 6, 23, 0, tzinfo=dt.timezone.utc))]
    job = LookupJob(spark, make_inputs(spark, defs, runs=runs), JobPaths.under(root))
    got = job.run_one(1)
    assert got.count() == 6
    published = spark_rows(job.store.read(with_partitions=True))
    assert sum(published.values()) == 6
    again = job.run_one(1)
    assert spark_rows(job.store.read(with_partitions=True)) == published and again.count() == 6

    # Run 2 shares run 1's identity but its definitions now name a missing column: it fails,
    # publishes nothing and leaves run 1's partition as it was.
    bad = worked_example_definitions(1) + [(2, 7, 1, "m|hotels.a", "%%hotels.stars%%", 1, 0, 5)]
    job2 = LookupJob(spark, make_inputs(spark, bad, runs=runs), JobPaths.under(root))
    assert job2.run_one(2).count() == 0
    assert spark_rows(job2.store.read(with_partitions=True)) == published
    audit = job2.audit.read().filter(F.col("run_id") == 2).collect()
    kinds = sorted((r.step_no, r.row_kind, r.IsComplete) for r in audit)
    assert kinds[-3:] == [(5, "content_check", 0), (8, "job_error_detail", 0), (9, "job_error_central", 0)]


def test_run_all_keeps_latest_run_per_partition_and_resumes(spark):
    root = tempfile.mkdtemp(prefix="job-all-")
    early = dt.datetime(2026, 1, 6, 20, 0, tzinfo=dt.timezone.utc)
    late = dt.datetime(2026, 1, 6, 21, 0, tzinfo=dt.timezone.utc)
    defs = worked_example_definitions(1) + [d for d in worked_example_definitions(2) if d[2] == 2]
    runs = [run_row(1, started=early), run_row(2, started=late)]
    inputs = make_inputs(spark, defs, runs=runs)
    job = LookupJob(spark, inputs, JobPaths.under(root))
    returned = spark_rows(job.run_all())
    published = spark_rows(job.store.read(with_partitions=True))
    assert {r.slot_id for r in job.store.read().collect()} == {"7hotelsab2"}  # run 2 replaced run 1
    audit = spark_rows(job.audit.read())
    # Running again, as after a stop part-way, ends in the same state.
    assert spark_rows(LookupJob(spark, inputs, JobPaths.under(root)).run_all()) == returned
    assert spark_rows(job.store.read(with_partitions=True)) == published
    assert spark_rows(job.audit.read()) == audit


def test_runs_share_stored_content(spark):
    defs = worked_example_definitions(1) + worked_example_definitions(2)
    inputs = make_inputs(spark, defs, runs=[run_row(1), run_row(2, cpgn="other")])
    job = LookupJob(spark, inputs, JobPaths.under(tempfile.mkdtemp(prefix="job-shared-")))
    assert job.run_all().count() == job.store.read().count() == 12
    assert sum(job.store.content([b]).count() for b in job.store.batches()) == 6


def test_partition_values(spark):
    runs = [run_row(1), run_row(2, job="test", test="MANUAL", run_date="2026-01-11"), run_row(3, job="qa")]
    inputs = make_inputs(spark, worked_example_definitions(), runs=runs)
    got = {r.run_id: (r.test_type, r.launch_date) for r in R.partition_values(inputs.runs).collect()}
    assert got == {1: (None, dt.date(2026, 1, 6)), 2: ("MANUAL", dt.date(2026, 1, 11))}
    assert os.environ.get("TEST_DATA_DIR")


def test_quarantine_is_replaced_per_run(spark):
    from slotweave.plans.sinks import write_quarantine

    root = tempfile.mkdtemp(prefix="quarantine-")
    schema = "run_id bigint, module_id int, var_position int, var_source string, var_structure string, reason string"
    bad = spark.createDataFrame([(1, 7, 1, "m|t.a;", "%%t.b%%", "bad_key"), (2, 7, 1, "m|t", None, "null_template")],
                                schema)
    runs = spark.createDataFrame([(1,), (2,)], "run_id bigint")
    assert write_quarantine(bad, root, runs).count() == 2
    # Run 1 is fixed: its rejected definitions go, run 2's stay.
    fixed = bad.filter("run_id = 2").limit(0)
    got = write_quarantine(fixed, root, runs.filter("run_id = 1")).collect()
    assert [(r.run_id, r.reason) for r in got] == [(2, "null_template")]


def test_tables_held_only_by_the_linked_source(spark):
    inputs = make_inputs(spark, worked_example_definitions(), registry=(("hotels", "LINKED", 1),))
    inputs.main = FrameTables({})
    assert LookupPlan(spark, inputs).build_lookup.count() == 6
    inputs = make_inputs(spark, worked_example_definitions(), registry=(("hotels", "LINKED", 1),))
    inputs.linked = FrameTables({})
    assert [r.problem for r in LookupPlan(spark, inputs).missing.select("problem").distinct().collect()] == ["undelivered"]


def test_each_reason_of_a_failure_is_logged_once(spark):
    root = tempfile.mkdtemp(prefix="job-")
    column, table, malformed = ("m|hotels.a", "%%hotels.stars%%"), ("m|nowhere.a", "%%t.b%%"), ("m|hotels.a;", "%%t.b%%")
    for source, template in (column, table, malformed, malformed, column):
        job = LookupJob(spark, make_inputs(spark, [(1, 7, 1, source, template, 1, 0, 5)]), JobPaths.under(root))
        assert job.run_one(1).count() == 0
    for kind in ("job_error_detail", "job_error_central"):
        rows = job.audit.read().where(F.col("row_kind") == kind).collect()
        assert sorted(r.ErrorMessage for r in rows) == [
            "malformed: malformed", "unserved: columns missing in: hotels", "unserved: tables not served: nowhere"]


def test_empty_text_and_null_locate_different_lookups(spark):
    store = PublishedLookups(spark, tempfile.mkdtemp(prefix="publish-"))
    day = dt.date(2026, 1, 6)
    parts = [(1, "prod", "prod", None, day, "en_us", ""), (2, "prod", "prod", None, day, "en_us", None), (3, "prod", "prod", "", day, "en_us", "=")]
    store.publish(spark.createDataFrame([(i, "s", "c", "", f"v{i}") for i in (1, 2, 3)], LOOKUP), _parts(spark, parts))
    assert {(r.value, r.test_type, r.cpgn_type, r.lookup_key) for r in store.read(with_partitions=True).collect()} == {
        ("v1", None, "", ""), ("v2", None, None, ""), ("v3", "", "=", "")}
    store.publish(spark.createDataFrame([], LOOKUP), _parts(spark, parts[:1]))
    assert {r.value for r in store.read(with_partitions=True).collect()} == {"v2", "v3"}
    back = write_partitioned(_parts(spark, parts), tempfile.mkdtemp(prefix="runs-"), R.PARTITION_COLUMNS)
    assert {tuple(r) for r in back.collect()} == set(parts)


def test_a_run_that_fails_later_shows_both_outcomes(spark):
    root = tempfile.mkdtemp(prefix="job-")
    good, bad = worked_example_definitions(), [(1, 7, 1, "m|hotels.a", "%%hotels.stars%%", 1, 0, 5)]
    for definitions in (good, bad, bad):
        job = LookupJob(spark, make_inputs(spark, definitions), JobPaths.under(root))
        job.run_all()
    rows = job.audit.read().filter("row_kind = 'content_check'").orderBy("IsComplete").collect()
    assert [(r.IsComplete, r.ErrorMessage) for r in rows] == [(0, "columns missing in: hotels"), (1, None)]
    assert all(r.StartDate < r.EndDate for r in rows)


def test_lines_of_runs_that_left_are_gone(spark):
    root = tempfile.mkdtemp(prefix="lines-")
    lines = spark.createDataFrame([(1, '{"slot_id": "a"}'), (2, '{"slot_id": "b"}')], "run_id bigint, line string")
    assert write_json_lines(lines, root).count() == 2
    assert [r.run_id for r in write_json_lines(lines.filter("run_id = 1"), root).collect()] == [1]
    assert write_json_lines(lines.limit(0), root).collect() == []


def test_database_tables_are_read_in_ranges(monkeypatch):
    """A stand-in reader notes its options; no database is needed."""

    class Reader(dict):
        def option(self, key, value):
            self[key] = value
            return self

        def load(self):
            return dict(self)

    tables = JdbcTables(None, "jdbc:db", name_pattern="content.{table}", splits={"offers": RangeSplit("id", 1, 90, 4)})
    monkeypatch.setattr(JdbcTables, "_reader", lambda self: Reader())
    assert tables.table("offers") == {"dbtable": "content.offers", "partitionColumn": "id", "lowerBound": 1,
                                      "upperBound": 90, "numPartitions": 4}
    assert tables.query("SELECT 1") == {"query": "SELECT 1"}


def test_ranges_hold_equally_many_rows(spark, monkeypatch):
    """Stand-in readers answer from a view; no database is needed."""
    # Most values are small, one value has a third of all rows, some rows have no value, and names hold quotes.
    spark.range(9000).selectExpr(
        "CASE WHEN id % 3 = 0 THEN 7 WHEN id % 100 = 1 THEN NULL ELSE CAST(exp(id / 600) AS BIGINT) END AS market",
        "concat('o', chr(39), id) AS name").createOrReplaceTempView("content_offers")
    monkeypatch.setattr("slotweave.sources.jdbc._quoted", lambda text: '"%s"' % text)  # Spark's SQL doubles no quotes.

    class Reader:
        def option(self, key, value):
            self.sql = value
            return self

        def load(self):
            return spark.sql(self.sql)

        def jdbc(self, url, table, predicates):
            return [spark.table(table).where(p) for p in predicates]

    monkeypatch.setattr(JdbcTables, "_reader", lambda self: Reader())
    read = lambda *columns: JdbcTables(
        spark, "jdbc:db", name_pattern="content_{table}", splits={"offers": BalancedSplit(columns, 8)}).table("offers")
    parts = read("market", "name")
    sizes = [p.count() for p in parts]
    assert sum(sizes) == 9000 and len(sizes) == 9 and max(sizes) <= 2 * 9000 / 8
    assert len({r.name for p in parts for r in p.collect()}) == 9000
    # By the market alone, rows of one market stay together.
    assert sum(p.count() for p in read("market")) == 9000
    spark.table("content_offers").limit(0).createOrReplaceTempView("content_offers")
    assert [p.count() for p in read("market")] == [0, 0]


def test_only_the_catalogue_says_that_a_table_is_missing(spark, monkeypatch):
    """Stand-in readers answer or refuse; no database is needed."""

    def reader(rows, error=None):
        class Reader:
            option = lambda self, *_: self

            def load(self):
                if error:
                    raise error
                return spark.createDataFrame(rows, "table_name string")

        return lambda self: Reader()

    tables = JdbcTables(spark, "jdbc:db")
    monkeypatch.setattr(JdbcTables, "_reader", reader([("offers",)]))
    assert tables.has_table("offers")
    monkeypatch.setattr(JdbcTables, "_reader", reader([]))
    assert not tables.has_table("offers")
    monkeypatch.setattr(JdbcTables, "_reader", reader([], PermissionError("login refused")))
    with pytest.raises(PermissionError):
        tables.has_table("offers")


def test_an_unreadable_file_is_no_missing_table(spark, tmp_path):
    (tmp_path / "broken.parquet").write_text("this is no Parquet file")
    tables = ParquetTables(spark, str(tmp_path))
    assert not tables.has_table("absent")
    with pytest.raises(Exception, match="broken"):
        tables.has_table("broken")


def test_tables_in_separate_databases(spark):
    class Refused(FrameTables):
        """A database that refuses the login, made up for the test."""

        def has_table(self, name):
            raise PermissionError("login refused")

    def job(root, registry, main, linked):
        definitions = worked_example_definitions(1) + [(2, 7, 1, "m|rooms.a", "%%rooms.name%%", 1, 0, 5)]
        inputs = make_inputs(spark, definitions, runs=[run_row(1), run_row(2, cpgn="other")], registry=registry)
        inputs.content_tables = ("hotels", "rooms")
        hotels = inputs.main.table("hotels")
        inputs.main, inputs.linked = (FrameTables(dict.fromkeys(names, hotels)) if names is not None else Refused({}) for names in (main, linked))
        return LookupJob(spark, inputs, JobPaths.under(root))

    root = tempfile.mkdtemp(prefix="databases-")
    both = (("hotels", "LINKED", 1), ("rooms", "MAIN", 2))
    whole = job(root, both, ["rooms"], ["hotels"])
    rows = spark_rows(whole.with_sources(whole.run_all()))
    assert {(r[0], r[-1]) for r in rows} == {(1, "linked"), (2, "main")}
    # Moving a table changes the source only.
    moved = job(root, (("hotels", "MAIN", 1), ("rooms", "MAIN", 2)), ["rooms", "hotels"], [])
    assert {r[:-1] for r in spark_rows(moved.with_sources(moved.run_all()))} == {r[:-1] for r in rows}
    # The database that a table is routed to lacks it, whatever the others hold.
    lacking = job(root, both, ["hotels"], ["hotels"])
    assert {r.run_id for r in lacking.run_all().collect()} == {1}
    published = spark_rows(whole.store.read(with_partitions=True))
    with pytest.raises(PermissionError):
        job(root, both, ["rooms"], None).run_all()
    assert spark_rows(whole.store.read(with_partitions=True)) == published
