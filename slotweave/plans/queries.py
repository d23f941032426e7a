"""Ready-to-run queries over a folder of input tables.

Each function takes a Spark session and the folder holding the input
Parquet tables (``runs.parquet``, ``var_defs.parquet``, ...) and returns a
DataFrame.  Jobs that write (publishing, audit logs, streams) keep their
state under the session's shared checkpoint folder, one workspace per
input folder, so running them again continues rather than repeats.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from slotweave.functions.parsing import source_keys as keys_of
from slotweave.functions.parsing import source_table as table_of
from slotweave.functions.parsing import template_columns as columns_of
from slotweave.functions.timezones import INDIA, PACIFIC
from slotweave.functions.timezones import utc_to_zone as to_zone
from slotweave.operators import audit as A
from slotweave.operators import runs as R
from slotweave.operators import tables as T
from slotweave.operators.content import BROADCAST_NEEDS_LIMIT, union_all
from slotweave.operators.history import serving_periods
from slotweave.plans import campaigns
from slotweave.plans.job import JobPaths, LookupJob, job_audit_rows, latest_per_partition
from slotweave.plans.lookup import LookupPlan
from slotweave.plans.sinks import (
    AuditLog, check_each_row, workspace, write_json_lines, write_partitioned, write_quarantine)
from slotweave.plans.versions import PublishedLookups, VersionedLookups
from slotweave.sources.inputs import CONTENT_TABLES, REQUIRED_COLUMNS, LookupInputs
from slotweave.sources.tables import FrameTables, ParquetTables
from slotweave.streaming.audit_stream import run_audit_stream
from slotweave.streaming.latest_content import LatestTable, run_latest_stream


def _plan(spark: SparkSession, root: str, snapshot: str | None = None) -> LookupPlan:
    return LookupPlan(spark, LookupInputs.from_parquet(spark, root), snapshot)


def _content_frames(plan: LookupPlan) -> dict[str, DataFrame]:
    return {t: plan.content_table(t) for t in plan.inputs.delivered}


def _state(spark: SparkSession, root: str) -> str:
    """Tells whether a job that stopped had the same tables; over others, it starts anew."""
    return ParquetTables(spark, root).state((*REQUIRED_COLUMNS, *CONTENT_TABLES, "reruns"))


def _empty(spark: SparkSession, schema: str) -> DataFrame:
    return spark.createDataFrame([], schema)


# ---- whole jobs ------------------------------------------------------------------

def latest_run_id(spark: SparkSession, inputs: LookupInputs) -> int:
    """The latest started run that passes every check, or the latest of all if none does (ties: greatest id)."""
    plan = LookupPlan(spark, inputs)
    runs = inputs.runs.join(plan.ok_runs().withColumn("passes", F.lit(True)), "run_id", "left")
    row = runs.agg(F.max_by("run_id", F.struct(F.coalesce("passes", F.lit(False)), "started_utc", "run_id")).alias("r")).first()
    plan.release()
    if row.r is None:
        raise ValueError("the runs table is empty")
    return row.r


def content_lookup_run(spark: SparkSession, root: str, run_id: int | None = None) -> DataFrame:
    """Run the whole job for one run (by default the latest one that passes every check)."""
    inputs = LookupInputs.from_parquet(spark, root)
    rid = latest_run_id(spark, inputs) if run_id is None else run_id
    job = LookupJob(spark, inputs, JobPaths.under(workspace(spark, "content_lookup_run", root)))
    return job.run_one(rid)


def content_lookup_all_runs(spark: SparkSession, root: str) -> DataFrame:
    """Run the whole job for every run: statuses, quarantine, publishing and audit.

    Returns the successful runs' lookup rows.
    """
    inputs = LookupInputs.from_parquet(spark, root)
    job = LookupJob(spark, inputs, JobPaths.under(workspace(spark, "content_lookup_all_runs", root)))
    return job.run_all()


def lookup_separate_databases(spark: SparkSession, root: str) -> DataFrame:
    """Run the whole job over content that lies in three databases, and name the one that served each slot.

    Here, each database is the part of the folder that the registry routes to it.
    """
    tables = ParquetTables(spark, root)
    whole = LookupPlan(spark, LookupInputs.from_parquet(spark, root))
    held: dict[str, dict[str, DataFrame]] = {"main": {}, "linked": {}, "override": {}}
    for name in whole.inputs.delivered:
        held[whole.source_of(name)][name] = tables.table(name)
    main, linked, override = (FrameTables(frames) for frames in held.values())
    inputs = LookupInputs.from_sources(tables, main, linked, override)
    job = LookupJob(spark, inputs, JobPaths.under(workspace(spark, "lookup_separate_databases", root)))
    return job.with_sources(job.run_all())


def publish_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Publish every successful run into its partition and return the store as read back."""
    inputs = LookupInputs.from_parquet(spark, root)
    paths = JobPaths.under(workspace(spark, "publish_lookup", root))
    LookupJob(spark, inputs, paths).publish_all()
    return PublishedLookups(spark, paths.published).read(with_partitions=True).drop("run_id")


def publish_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Which run's lookup each published partition holds, after publishing all runs."""
    inputs = LookupInputs.from_parquet(spark, root)
    paths = JobPaths.under(workspace(spark, "publish_lookup", root))
    LookupJob(spark, inputs, paths).publish_all()
    return PublishedLookups(spark, paths.published).newest().drop("batch", "content")


def job_audit_rows_query(spark: SparkSession, root: str) -> DataFrame:
    """The audit rows the lookup job writes for each run, from start to end or failure."""
    return job_audit_rows(_plan(spark, root))


# ---- definitions and specs ----------------------------------------------------------

def parquet_scan(spark: SparkSession, root: str) -> DataFrame:
    """The live definitions table as stored."""
    return ParquetTables(spark, root).table("var_defs")


def select_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Each run's definition rows from the snapshot its flag chooses."""
    return _plan(spark, root).snapshot_rows


def resolve_market(spark: SparkSession, root: str) -> DataFrame:
    """Each run's market: the ids of its first definition that carries both."""
    return _plan(spark, root).market


def sourced_definitions(spark: SparkSession, root: str) -> DataFrame:
    """Chosen definitions that name a source, reduced to the columns specs need."""
    return _plan(spark, root).sourced


def distinct_definitions(spark: SparkSession, root: str) -> DataFrame:
    """Definitions with repeats removed per run, keeping their latest delivery position."""
    return _plan(spark, root).distinct_definitions


def parse_definitions(spark: SparkSession, root: str) -> DataFrame:
    """Distinct definitions parsed into table, key columns and value columns."""
    return _plan(spark, root).parse_definitions


def malformed_definitions(spark: SparkSession, root: str) -> DataFrame:
    """Rejected definitions with their reason, written to the quarantine table."""
    quarantine = f"{workspace(spark, 'malformed_definitions', root)}/quarantine"
    plan = _plan(spark, root)
    return write_quarantine(plan.malformed, quarantine, plan.runs)


def distinct_specs(spark: SparkSession, root: str) -> DataFrame:
    """One row per distinct spec of a run, with its latest delivery position."""
    return _plan(spark, root).specs


def compile_specs(spark: SparkSession, root: str) -> DataFrame:
    """Each run's specs, flagged when they read the override table."""
    return _plan(spark, root).compiled


def slot_id(spark: SparkSession, root: str) -> DataFrame:
    """Each spec with the slot id the lookup files it under."""
    return _plan(spark, root).slotted.drop("spec_ord")


def last_spec_per_slot(spark: SparkSession, root: str) -> DataFrame:
    """The spec that wins each run's slot id."""
    return _plan(spark, root).winners


def overwritten_specs(spark: SparkSession, root: str) -> DataFrame:
    """Specs that lose their slot id to a later spec, with the columns they lose."""
    return _plan(spark, root).overwritten


def required_tables(spark: SparkSession, root: str) -> DataFrame:
    """Distinct content tables each run's specs need."""
    return _plan(spark, root).required


def classify_tables(spark: SparkSession, root: str) -> DataFrame:
    """Each run's required tables, split into override and ordinary content tables."""
    return _plan(spark, root).classified


def route_tables(spark: SparkSession, root: str) -> DataFrame:
    """Whether each required table is read from the main or the linked source, or is unregistered."""
    return _plan(spark, root).routes


def missing_dependencies(spark: SparkSession, root: str) -> DataFrame:
    """Every reason a spec cannot be served."""
    return _plan(spark, root).missing


def lookup_summary(spark: SparkSession, root: str) -> DataFrame:
    """One status row per run, with its slot count and failing specs."""
    return _plan(spark, root).summary()


def _both_definitions(spark: SparkSession, root: str) -> DataFrame:
    t = ParquetTables(spark, root)
    return t.table("var_defs").unionByName(t.table("var_defs_backup"))


def source_table(spark: SparkSession, root: str) -> DataFrame:
    """The table each distinct source expression names."""
    src = _both_definitions(spark, root).select("var_source").filter(F.col("var_source").isNotNull()).distinct()
    return src.select("var_source", table_of("var_source").alias("table_name"))


def source_keys(spark: SparkSession, root: str) -> DataFrame:
    """The ordered key columns each distinct source expression names."""
    src = _both_definitions(spark, root).select("var_source").filter(F.col("var_source").isNotNull()).distinct()
    return src.select("var_source", keys_of("var_source").alias("key_cols"))


def template_columns(spark: SparkSession, root: str) -> DataFrame:
    """The value columns each distinct template uses."""
    tpl = _both_definitions(spark, root).select("var_structure").distinct()
    return tpl.select("var_structure", columns_of("var_structure").alias("value_cols"))


# ---- runs ---------------------------------------------------------------------------

def _runs(spark: SparkSession, root: str) -> DataFrame:
    return LookupInputs.from_parquet(spark, root).runs


def canonical_locale(spark: SparkSession, root: str) -> DataFrame:
    """Each run's country code and canonical locale."""
    return R.canonical_locale(_runs(spark, root))


def run_identity_check(spark: SparkSession, root: str) -> DataFrame:
    """Each run's first identity problem, or none."""
    return R.run_identity_check(_runs(spark, root))


def resolve_process(spark: SparkSession, root: str) -> DataFrame:
    """Each run's process id and name, by canonical locale and brand."""
    inputs = LookupInputs.from_parquet(spark, root)
    return R.resolve_process(inputs.runs, inputs.process_config)


def format_local_date(spark: SparkSession, root: str) -> DataFrame:
    """Each run's start as a Pacific calendar date."""
    return R.format_local_start_date(_runs(spark, root))


def launch_date(spark: SparkSession, root: str, rollover_after_hour: int | None = None) -> DataFrame:
    """Each run's launch date: Pacific business date in production, the given date otherwise."""
    return R.launch_date(_runs(spark, root), rollover_after_hour)


def write_run_partitioned(spark: SparkSession, root: str) -> DataFrame:
    """Each valid run under the six values that locate its output: written so partitioned, and read back."""
    return write_partitioned(R.partition_values(_runs(spark, root)),
                             f"{workspace(spark, 'write_run_partitioned', root)}/runs", R.PARTITION_COLUMNS)


def route_audit(spark: SparkSession, root: str) -> DataFrame:
    """Each run's audit log family and its completion and failure messages."""
    return R.route_audit(_runs(spark, root))


def superseded_runs(spark: SparkSession, root: str) -> DataFrame:
    """Successful runs whose partition a later run with the same identity keeps."""
    plan = _plan(spark, root)
    kept = latest_per_partition(plan.status, plan.runs)
    return kept.filter(F.col("run_id") != F.col("kept_run_id")).select("run_id", "kept_run_id")


def first_value(spark: SparkSession, root: str, table: str = "process_config", column: str = "process_name",
                order: str = "id") -> DataFrame:
    """One value from the first row of a small table in a stated order; fails on an empty table."""
    return T.first_value(ParquetTables(spark, root).table(table), column, order)


# ---- audit ----------------------------------------------------------------------------

def utc_to_zone(spark: SparkSession, root: str) -> DataFrame:
    """Each event's start as Pacific and India wall-clock time."""
    ev = LookupInputs.from_parquet(spark, root).step_events.dropDuplicates(["event_id"])
    return ev.select("event_id", "start_utc", to_zone("start_utc", PACIFIC).alias("pacific_start"),
                     to_zone("start_utc", INDIA).alias("india_start"))


def expand_audit(spark: SparkSession, root: str) -> DataFrame:
    """The audit rows of each distinct step event."""
    inputs = LookupInputs.from_parquet(spark, root)
    return A.expand_audit(inputs.step_events, inputs.runs).drop("run_id")


def append_audit(spark: SparkSession, root: str) -> DataFrame:
    """Step events appended to the routed audit logs, read back; appending again adds nothing."""
    inputs = LookupInputs.from_parquet(spark, root)
    log = AuditLog(spark, f"{workspace(spark, 'append_audit', root)}/audit")
    expanded = A.expand_audit(inputs.step_events, inputs.runs)
    process = R.resolve_process(inputs.runs, inputs.process_config)
    log.append(A.audit_records(expanded, process))
    return log.read()


def audit_log_stream(spark: SparkSession, root: str) -> DataFrame:
    """The audit logs kept up to date from a stream of step events, read back."""
    inputs = LookupInputs.from_parquet(spark, root)
    ws = workspace(spark, "audit_log_stream", root)
    events = ParquetTables(spark, root).stream("step_events")
    run_audit_stream(spark, events, inputs.runs, inputs.process_config, f"{ws}/audit", f"{ws}/checkpoint")
    return AuditLog(spark, f"{ws}/audit").read()


# ---- content --------------------------------------------------------------------------

def content_column_inventory(spark: SparkSession, root: str) -> DataFrame:
    """The columns each content table offers, with their types."""
    return _plan(spark, root).inventory


def lower_locale(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct content locale with its lower-case form."""
    plan = _plan(spark, root)
    return T.distinct_locales(_content_frames(plan).values())


def jdbc_scan_table(spark: SparkSession, root: str, table: str = "hotel_content") -> DataFrame:
    """A whole content table from the main source (here the Parquet folder)."""
    plan = _plan(spark, root)
    if table not in plan.inputs.content_tables or not plan.inputs.main.has_table(table):
        raise ValueError(f"unknown content table {table!r}")
    return plan.inputs.main.table(table)


def jdbc_scan_linked(spark: SparkSession, root: str, table: str = "offer_content") -> DataFrame:
    """A whole content table the registry routes to the linked source."""
    plan = _plan(spark, root)
    if plan.route_map.get(table) != "linked":
        raise ValueError(f"table {table!r} is not routed to the linked source")
    return plan.inputs.linked.table(table)


def jdbc_scan_query(spark: SparkSession, root: str,
                    query: str = "SELECT table_name, server_name FROM {content_registry}") -> DataFrame:
    """A caller's query run in the source; by default, the content registry."""
    return ParquetTables(spark, root).query(query, ["content_registry"])


def filter_market(spark: SparkSession, root: str) -> DataFrame:
    """Content rows that belong to any run's market."""
    plan = _plan(spark, root)
    markets = {(r.tpid, r.eapid) for r in plan.market.filter("tpid IS NOT NULL AND eapid IS NOT NULL")
               .select("tpid", "eapid").distinct().collect()}
    frames = _content_frames(plan)
    out = union_all([T.rows_in_markets(df, t, markets) for t, df in frames.items()])
    return out if out is not None else _empty(spark, "tpid int, eapid int, table_name string, row_ord bigint")


def _load_needs(plan: LookupPlan, kind: str) -> DataFrame:
    classified = plan.classified.filter(F.col("kind") == F.lit(kind))
    with_market = plan.market.filter("tpid IS NOT NULL AND eapid IS NOT NULL")
    needs = classified.join(with_market, "run_id")
    if kind == "content":
        routed = classified.join(plan.routes, "table_name", "left")
        delivered = [t for t in plan.inputs.delivered if t not in plan.inputs.override_tables]
        bad = routed.filter(
            F.col("source").eqNullSafe(F.lit("unregistered")) | ~F.col("table_name").isin(*delivered)
        ).select("run_id").distinct()
        needs = needs.join(bad, "run_id", "left_anti")
    return needs.select("run_id", "table_name", "tpid", "eapid")


def _loaded(plan: LookupPlan, kind: str) -> DataFrame:
    frames = {t: plan.content_table(t) for t in plan.inputs.delivered
              if (t in plan.inputs.override_tables) == (kind == "override")}
    out = T.load_for_runs(frames, _load_needs(plan, kind))
    return out if out is not None else _empty(plan.spark, "run_id bigint, table_name string, row_ord bigint")


def load_content_tables(spark: SparkSession, root: str) -> DataFrame:
    """Ordinary content rows each run loads for its market from its routed source."""
    return _loaded(_plan(spark, root), "content")


def load_override_tables(spark: SparkSession, root: str) -> DataFrame:
    """Override content rows each run loads for its market."""
    return _loaded(_plan(spark, root), "override")


def union_sources(spark: SparkSession, root: str) -> DataFrame:
    """Ordinary and override content rows loaded per run, together."""
    plan = _plan(spark, root)
    return _loaded(plan, "content").unionByName(_loaded(plan, "override"))


def build_lookup(spark: SparkSession, root: str) -> DataFrame:
    """The long-form lookup of every run whose lookup can be built."""
    return _plan(spark, root).build_lookup


def attach_content(spark: SparkSession, root: str) -> DataFrame:
    """Keyed values of every servable winning spec, whatever else its run fails."""
    return _plan(spark, root).attach_content


def market_shape_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Winning keyed values per market, table, key list and column, shared by runs."""
    return _plan(spark, root).market_shape_lookup()


def project_content(spark: SparkSession, root: str) -> DataFrame:
    """Every content row behind each winning slot column, before repeats are resolved."""
    return _plan(spark, root).project_content()


def _key_shape_query(spark: SparkSession, root: str, fn, schema: str) -> DataFrame:
    plan = _plan(spark, root)
    out = fn(_content_frames(plan), plan.key_shapes())
    return out if out is not None else _empty(spark, schema)


def _ok_needs(plan: LookupPlan) -> DataFrame:
    return plan.needs(buildable_only=True).join(plan.ok_runs(), "run_id", "left_semi")


def empty_slots(spark: SparkSession, root: str) -> DataFrame:
    """Slots of successful runs whose table has no rows in the run's market."""
    plan = _plan(spark, root)
    winners = plan.winners.join(plan.ok_runs(), "run_id", "left_semi")
    slots = winners.join(plan.market, "run_id").select("run_id", "slot_id", "table_name", "tpid", "eapid")
    wanted = slots.select("table_name", "tpid", "eapid").distinct().collect()
    by_table: dict[str, set] = {}
    for r in wanted:
        by_table.setdefault(r.table_name, set()).add((r.tpid, r.eapid))
    present = union_all([
        T.rows_in_markets(plan.content_table(t), t, m).select("table_name", "tpid", "eapid").distinct()
        for t, m in sorted(by_table.items()) if t in plan.inputs.delivered
    ])
    if present is not None:
        # ``present`` holds at most one row per collected (table, market) pair.
        small = len(wanted) <= BROADCAST_NEEDS_LIMIT
        slots = slots.join(F.broadcast(present) if small else present, ["table_name", "tpid", "eapid"], "left_anti")
    return slots.select("run_id", "slot_id", "table_name")


def _slot_columns(plan: LookupPlan) -> DataFrame:
    winners = plan.winners.join(plan.ok_runs(), "run_id", "left_semi")
    return winners.select("run_id", "slot_id", F.explode("value_cols").alias("column_name"))


def lookup_growth(spark: SparkSession, root: str) -> DataFrame:
    """How each run, reruns included, changed the lookup of the run before it with the same identity."""
    inputs = LookupInputs.from_parquet(spark, root).with_reruns(ParquetTables(spark, root).table("reruns"))
    return campaigns.lookup_growth(LookupPlan(spark, inputs))


def lookup_rollback(spark: SparkSession, root: str, withdrawn: Iterable[int] | None = None) -> DataFrame:
    """Publish the lookup of every run, reruns included, take some back, and return the store as read back.

    By default, the newest successful run of every partition is taken back.
    """
    inputs = LookupInputs.from_parquet(spark, root).with_reruns(ParquetTables(spark, root).table("reruns"))
    plan = LookupPlan(spark, inputs)
    store = VersionedLookups(spark, f"{workspace(spark, 'lookup_rollback', root)}/{_state(spark, root)}")
    batch = store.new_batch()
    store.write_shared(*campaigns.lookups_at_start(plan), batch)
    runs = plan.runs.join(plan.ok_runs(), "run_id")
    store.commit(R.partition_values(runs).join(runs.select("run_id", "started_utc"), "run_id"), batch, content=[batch])
    plan.release()
    newest = store.newest(with_withdrawn=True)
    store.withdraw(newest if withdrawn is None else spark.createDataFrame([(r,) for r in withdrawn], "run_id bigint"))
    return store.read()


def content_send_check(spark: SparkSession, root: str) -> DataFrame:
    """Keys per slot whose content is in another language, out of date or incomplete."""
    return campaigns.content_send_check(_plan(spark, root))


def content_history(spark: SparkSession, root: str) -> DataFrame:
    """The content rows that each lookup key ever served, and when."""
    plan = _plan(spark, root)
    out = union_all([serving_periods(plan.content_table(t), shapes) for t, shapes in plan.key_shapes().items()])
    schema = ("table_name string, key_cols array<string>, tpid int, eapid int, lookup_key string, row_ord bigint, "
              "valid_from timestamp, valid_to timestamp")
    return out if out is not None else _empty(spark, schema)


def content_latest_stream(spark: SparkSession, root: str) -> DataFrame:
    """The latest delivered row per market and offer, kept from a stream and read back."""
    tables = ParquetTables(spark, root)
    schema = tables.table("offer_content").schema
    ws = workspace(spark, "content_latest_stream", root)
    table = LatestTable(spark, f"{ws}/latest", ["tpid", "eapid", "offer_id"])
    run_latest_stream(spark, tables.stream("offer_content"), table, f"{ws}/checkpoint")
    return table.read(schema).select(
        "tpid", "eapid", "offer_id", "row_ord", "dest_id", "locale", "brand", "title", "price", "updated_utc")
