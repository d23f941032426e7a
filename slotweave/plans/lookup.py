"""The lookup job as one lazily built plan over all runs.

:class:`LookupPlan` names every intermediate of the job (snapshot rows,
specs, routes, problems, statuses, content lookups) as a DataFrame built on
first use.  Definitions-sized frames are cached because many outputs reuse
them; content is never cached, and content rows never reach the driver.
The only driver-side collections are the routes and the shape metadata,
both bounded by the template catalogue.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotweave.operators import content as C
from slotweave.operators import dependencies as D
from slotweave.operators import runs as R
from slotweave.operators import specs as S
from slotweave.plans.sinks import repeat_texts_cheaply
from slotweave.plans.versions import CONTENT_SCHEMA
from slotweave.sources.inputs import LookupInputs

LOOKUP_COLUMNS = ("run_id", "slot_id", "column_name", "lookup_key", "value")
NEED_JOIN_KEYS = ("table_name", "key_cols", "tpid", "eapid", "column_lower")
LOOKUP_SCHEMA = "run_id bigint, slot_id string, column_name string, lookup_key string, value string"
# Per-run frames (one row per run at most) are broadcast up to this many runs.
RUN_BROADCAST_LIMIT = 1_000_000


class LookupPlan:
    """All intermediates of the lookup job for every run in ``inputs.runs``.

    ``snapshot`` forces the live or backup definitions for every run
    ('live' or 'backup'); by default each run's flag decides.
    """

    def __init__(self, spark: SparkSession, inputs: LookupInputs, snapshot: str | None = None):
        self.spark = spark
        self.inputs = inputs
        self.snapshot = snapshot
        repeat_texts_cheaply(spark)
        self._cached: list[DataFrame] = []

    def _keep(self, df: DataFrame) -> DataFrame:
        """Cache a definitions-sized frame that several outputs reuse."""
        self._cached.append(df.cache())
        return df

    def release(self) -> None:
        """Drop the cached frames once nothing built from this plan is still to run."""
        for df in self._cached:
            df.unpersist()
        self._cached.clear()

    # ---- definitions and specs -------------------------------------------------

    @cached_property
    def runs(self) -> DataFrame:
        return self.inputs.runs

    @cached_property
    def run_count(self) -> int:
        return self.runs.count()

    @cached_property
    def few_runs(self) -> bool:
        """Whether per-run frames are small enough to broadcast (checked by count)."""
        return self.run_count <= RUN_BROADCAST_LIMIT

    @cached_property
    def snapshot_rows(self) -> DataFrame:
        i = self.inputs
        return S.select_snapshot(self.runs, i.var_defs, i.var_defs_backup, self.snapshot, self.few_runs)

    @cached_property
    def market(self) -> DataFrame:
        return S.resolve_market(self.runs, self.snapshot_rows)

    @cached_property
    def sourced(self) -> DataFrame:
        return S.sourced_definitions(self.snapshot_rows)

    @cached_property
    def distinct_definitions(self) -> DataFrame:
        return S.distinct_definitions(self.sourced)

    @cached_property
    def parsed(self) -> DataFrame:
        return self._keep(S.parsed_definitions(self.distinct_definitions))

    @cached_property
    def parse_definitions(self) -> DataFrame:
        return S.parse_definitions(self.parsed)

    @cached_property
    def malformed(self) -> DataFrame:
        return S.malformed_definitions(self.parsed)

    @cached_property
    def specs(self) -> DataFrame:
        return self._keep(S.distinct_specs(self.parsed))

    @cached_property
    def compiled(self) -> DataFrame:
        return S.compile_specs(self.specs, self.inputs.override_tables)

    @cached_property
    def slotted(self) -> DataFrame:
        return S.with_slot_ids(self.specs)

    @cached_property
    def winners(self) -> DataFrame:
        return self._keep(S.last_spec_per_slot(self.slotted))

    @cached_property
    def overwritten(self) -> DataFrame:
        return S.overwritten_specs(self.slotted, self.winners)

    @cached_property
    def required(self) -> DataFrame:
        return S.required_tables(self.specs)

    @cached_property
    def classified(self) -> DataFrame:
        return S.classify_tables(self.required, self.inputs.override_tables)

    # ---- routing, dependencies and status ---------------------------------------

    @cached_property
    def routes(self) -> DataFrame:
        return D.route_tables(self.required, self.inputs.registry, self.inputs.override_tables)

    @cached_property
    def route_map(self) -> dict[str, str]:
        """Route of every registered table name (a few rows, collected)."""
        latest = D.latest_registry(self.inputs.registry).collect()
        return {r.table_name: ("linked" if r.server_name == D.LINKED_SERVER else "main") for r in latest}

    def source_of(self, name: str) -> str:
        """The source that a content table is read from: 'override', 'linked' or 'main'."""
        return "override" if name in self.inputs.override_tables else self.route_map.get(name, "main")

    @cached_property
    def content_schemas(self):
        return {t: self.inputs.content(t, self.route_map.get(t, "main")).schema for t in self.inputs.delivered}

    @cached_property
    def inventory(self) -> DataFrame:
        return D.column_inventory(self.spark, self.content_schemas)

    @cached_property
    def missing(self) -> DataFrame:
        return self._keep(D.missing_dependencies(
            self.specs, self.routes, self.inventory, self.inputs.delivered, self.inputs.override_tables
        ))

    @cached_property
    def identity(self) -> DataFrame:
        return R.run_identity_check(self.runs)

    @cached_property
    def process(self) -> DataFrame:
        return R.resolve_process(self.runs, self.inputs.process_config)

    @cached_property
    def status(self) -> DataFrame:
        return self._keep(D.run_status(
            self.runs, self.process, self.market, self.malformed, self.slotted, self.missing, self.few_runs
        ))

    def summary(self) -> DataFrame:
        return self.status.select("run_id", "status", "slots", "failed_specs", "failed_tables")

    # ---- content -----------------------------------------------------------------

    def needs(self, buildable_only: bool) -> DataFrame:
        """One row per (run, winning slot, value column) that content serves.

        Only runs with a market and specs without problems; with
        ``buildable_only`` also only runs whose whole lookup can be built.
        """
        bad = self.missing.select(*S.SPEC_COLUMNS).distinct()
        servable = self.winners.join(bad, list(S.SPEC_COLUMNS), "left_anti")
        runs = self.status.filter(F.col("has_market"))
        if buildable_only:
            runs = runs.filter(F.col("buildable"))
        runs = runs.select("run_id", "tpid", "eapid")
        return servable.join(F.broadcast(runs) if self.few_runs else runs, "run_id").select(
            "run_id", "slot_id", "table_name", "key_cols", "tpid", "eapid",
            F.explode("value_cols").alias("column_name"),
        ).withColumn("column_lower", F.lower("column_name"))

    def shapes(self, needs: DataFrame) -> tuple[dict[str, list[C.Shape]], int]:
        """Shapes per table for the given needs, and the number of need rows."""
        rows = (
            needs.groupBy("table_name", "key_cols")
            .agg(
                F.collect_set(F.struct("tpid", "eapid")).alias("markets"),
                F.collect_set("column_lower").alias("columns"),
                F.count(F.lit(1)).alias("n"),
            )
            .collect()
        )
        by_table: dict[str, list[C.Shape]] = {}
        total = 0
        for r in sorted(rows, key=lambda r: (r.table_name, list(r.key_cols))):
            shape = C.Shape(
                r.table_name,
                tuple(r.key_cols),
                frozenset((m.tpid, m.eapid) for m in r.markets),
                tuple(sorted(r.columns)),
            )
            by_table.setdefault(r.table_name, []).append(shape)
            total += r.n
        return by_table, total

    def content_table(self, name: str) -> DataFrame:
        return self.inputs.content(name, self.route_map.get(name, "main"))

    def _empty(self, schema: str) -> DataFrame:
        return self.spark.createDataFrame([], schema)

    def salt_buckets(self) -> int:
        return int(self.spark.conf.get("spark.sql.shuffle.partitions", "200"))

    def winning_content(self, by_table: dict[str, list[C.Shape]]) -> DataFrame | None:
        return C.union_all([C.winning_values(self.content_table(t), shapes) for t, shapes in by_table.items()])

    def no_rows(self) -> DataFrame:
        """Content without any row, for needs that no table serves."""
        return self._empty(CONTENT_SCHEMA)

    def winning_rows(self, by_table: dict[str, list[C.Shape]]) -> DataFrame:
        """The row that serves each key, once for all slots that show it."""
        content = C.union_all([C.winning_rows(self.content_table(t), shapes) for t, shapes in by_table.items()])
        return self.no_rows() if content is None else content

    def lookup_for(self, needs: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
        """Long-form lookup rows for the given needs (plus ``extra`` need columns)."""
        by_table, total = self.shapes(needs)
        content = self.winning_content(by_table)
        if content is None:
            return self._empty(LOOKUP_SCHEMA).select(*[F.lit(None).alias(c) for c in extra], "*").select(
                *extra, *LOOKUP_COLUMNS)
        joined = C.attach(needs, content, total, NEED_JOIN_KEYS, self.salt_buckets())
        return joined.select(*extra, *LOOKUP_COLUMNS)

    @cached_property
    def build_lookup(self) -> DataFrame:
        """Lookup rows of every run whose lookup can be built."""
        return self.lookup_for(self.needs(buildable_only=True))

    @cached_property
    def attach_content(self) -> DataFrame:
        """Lookup rows of every servable winning spec, whatever else fails."""
        return self.lookup_for(self.needs(buildable_only=False))

    def market_shape_lookup(self) -> DataFrame:
        needs = self.needs(buildable_only=False)
        by_table, total = self.shapes(needs)
        content = self.winning_content(by_table)
        schema = ("tpid int, eapid int, table_name string, key_cols array<string>, column_name string, "
                  "lookup_key string, value string")
        if content is None:
            return self._empty(schema)
        distinct_needs = needs.select(*NEED_JOIN_KEYS, "column_name").distinct()
        # Distinct needs are no more than the need rows, which were counted.
        joined = C.attach(distinct_needs, content, total, NEED_JOIN_KEYS, self.salt_buckets())
        return joined.select("tpid", "eapid", "table_name", "key_cols", "column_name", "lookup_key", "value")

    def project_content(self) -> DataFrame:
        needs = self.needs(buildable_only=False)
        by_table, total = self.shapes(needs)
        frames = [C.projected_values(self.content_table(t), shapes) for t, shapes in by_table.items()]
        content = C.union_all(frames)
        schema = "run_id bigint, slot_id string, row_ord bigint, column_name string, lookup_key string, value string"
        if content is None:
            return self._empty(schema)
        joined = C.attach(needs, content, total, NEED_JOIN_KEYS, self.salt_buckets())
        return joined.select("run_id", "slot_id", "row_ord", "column_name", "lookup_key", "value")

    def ok_runs(self) -> DataFrame:
        return self.status.filter(F.col("status") == F.lit("ok")).select("run_id")

    @cached_property
    def successful_lookup(self) -> DataFrame:
        """Lookup rows of runs that pass every check, identity and process included."""
        return self.build_lookup.join(self.ok_runs(), "run_id", "left_semi")

    # ---- key shapes over whole content tables -----------------------------------

    def key_shapes(self) -> dict[str, list[C.Shape]]:
        """Distinct (table, key list) of the specs whose keys the table has."""
        rows = self.specs.select("table_name", "key_cols").distinct().collect()
        by_table: dict[str, list[C.Shape]] = {}
        for r in sorted(rows, key=lambda r: (r.table_name, list(r.key_cols))):
            if r.table_name not in self.content_schemas:
                continue
            have = {f.name.lower() for f in self.content_schemas[r.table_name].fields}
            if all(k == "" or k.lower() in have for k in r.key_cols):
                by_table.setdefault(r.table_name, []).append(C.Shape(r.table_name, tuple(r.key_cols)))
        return by_table
