"""The inputs of the lookup job, bundled once and passed to every operator."""

from __future__ import annotations

from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotweave.sources.tables import ParquetTables, TableSource, require_columns

# Registry server name that routes a table to the linked source.
LINKED_SERVER = "LINKED"

# Content tables the job can serve lookups from.
CONTENT_TABLES = ("offer_content", "hotel_content", "segment_content", "config_loyalty")
# Content tables read from their fixed source with no registry check.
OVERRIDE_TABLES = ("config_loyalty",)

# Columns the job reads from each input table.
REQUIRED_COLUMNS = {
    "runs": ("run_id", "env_type", "job_type", "test_type", "run_date", "locale_name", "cpgn_type", "brand",
             "snapshot_flag", "started_utc"),
    "var_defs": ("run_id", "module_id", "var_position", "var_source", "var_structure", "tpid", "eapid", "row_ord"),
    "var_defs_backup": ("run_id", "module_id", "var_position", "var_source", "var_structure", "tpid", "eapid",
                        "row_ord"),
    "content_registry": ("table_name", "server_name", "row_ord"),
    "process_config": ("id", "process_name", "locale", "brand"),
    "step_events": ("event_id", "run_id", "step", "is_complete", "error_message", "start_utc", "end_utc",
                    "row_count", "ingested_utc"),
}
# Columns every content table must carry.
CONTENT_REQUIRED_COLUMNS = ("tpid", "eapid", "row_ord")


@dataclass
class LookupInputs:
    """Definitions, run parameters and the sources content is read from.

    ``main`` and ``linked`` serve ordinary content tables as the registry
    routes them; ``overrides`` serves the override tables, which skip the
    registry.  ``delivered`` lists the content tables that the source of each one has.
    """

    runs: DataFrame
    var_defs: DataFrame
    var_defs_backup: DataFrame
    registry: DataFrame
    process_config: DataFrame
    main: TableSource
    linked: TableSource
    overrides: TableSource
    step_events: DataFrame | None = None
    content_tables: tuple[str, ...] = CONTENT_TABLES
    override_tables: tuple[str, ...] = OVERRIDE_TABLES
    _delivered: tuple[str, ...] | None = field(default=None, repr=False)

    @property
    def delivered(self) -> tuple[str, ...]:
        if self._delivered is None:
            # One row per content table at most reaches the driver.
            names = self.registry.where(F.col("table_name").isin(*self.content_tables))
            latest = names.groupBy("table_name").agg(F.max_by("server_name", "row_ord")).collect()
            linked = {name for name, server in latest if server == LINKED_SERVER}
            self._delivered = tuple(
                name for name in self.content_tables
                if (self.overrides if name in self.override_tables else self.linked if name in linked else self.main).has_table(name))
        return self._delivered

    def content(self, name: str, route: str = "main") -> DataFrame:
        """A content table from the source its route names."""
        if name in self.override_tables:
            df = self.overrides.table(name)
        elif route == "linked":
            df = self.linked.table(name)
        else:
            df = self.main.table(name)
        return require_columns(df, name, CONTENT_REQUIRED_COLUMNS)

    def with_reruns(self, reruns: DataFrame) -> LookupInputs:
        """These inputs with later starts of some runs as runs of their own.

        ``reruns`` has (rerun_id, run_id, snapshot_flag, started_utc).  A rerun has its own id, flag and start; all else,
        definitions included, is that of the run that it names.  One that names no run is ignored.
        """
        again = reruns.select("run_id", "rerun_id", F.struct("snapshot_flag", "started_utc").alias("_own"))

        def repeated(df: DataFrame, own: tuple[str, ...] = ()) -> DataFrame:
            copies = df.join(again, "run_id").withColumns({"run_id": F.col("rerun_id"), **{c: F.col(f"_own.{c}") for c in own}})
            return df.unionByName(copies.select(*df.columns))

        return replace(self, runs=repeated(self.runs, ("snapshot_flag", "started_utc")), var_defs=repeated(self.var_defs),
                       var_defs_backup=repeated(self.var_defs_backup))

    @classmethod
    def from_sources(cls, job_tables: TableSource, main: TableSource, linked: TableSource,
                     overrides: TableSource) -> LookupInputs:
        """Inputs from separate sources.

        ``job_tables`` serves runs, definitions, registry, process config and
        step events (for example the upstream stage's Parquet output together
        with registry and config tables read over JDBC); ``main``, ``linked``
        and ``overrides`` serve content as the registry routes it.
        """
        def read(name: str) -> DataFrame:
            return require_columns(job_tables.table(name), name, REQUIRED_COLUMNS[name])

        events = read("step_events") if job_tables.has_table("step_events") else None
        return cls(
            runs=read("runs"),
            var_defs=read("var_defs"),
            var_defs_backup=read("var_defs_backup"),
            registry=read("content_registry"),
            process_config=read("process_config"),
            main=main,
            linked=linked,
            overrides=overrides,
            step_events=events,
        )

    @classmethod
    def from_parquet(cls, spark: SparkSession, root: str) -> LookupInputs:
        """All inputs from one folder of Parquet tables.

        The same folder stands in for the main, linked and override sources.
        """
        tables = ParquetTables(spark, root)
        return cls.from_sources(tables, tables, tables, tables)
