"""Routing, dependency checks and per-run status.

A spec can be served only when its table is registered (or is an override
table), delivered, and carries every column the spec names.  Every problem
is reported, for every spec, before anything is published.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from slotweave.operators.runs import identity_problem
from slotweave.operators.specs import SPEC_COLUMNS
from slotweave.sources.inputs import LINKED_SERVER

RUN_STATUSES = ("invalid_identity", "no_process", "no_market", "malformed", "unserved", "ok")


def latest_registry(registry: DataFrame) -> DataFrame:
    """One registry row per table name: the one with the greatest row_ord."""
    return registry.groupBy("table_name").agg(F.max_by(F.col("server_name"), F.col("row_ord")).alias("server_name"))


def route_tables(required: DataFrame, registry: DataFrame, override_tables=("config_loyalty",)) -> DataFrame:
    """Source of each required table: 'main', 'linked' or 'unregistered'.

    Names match exactly.  Override tables skip the registry and get no row.
    """
    names = required.select("table_name").distinct().filter(~F.col("table_name").isin(*override_tables))
    reg = latest_registry(registry).withColumn("_registered", F.lit(True))
    source = (
        F.when(F.col("_registered").isNull(), F.lit("unregistered"))
        .when(F.col("server_name").eqNullSafe(F.lit(LINKED_SERVER)), F.lit("linked"))
        .otherwise(F.lit("main"))
    )
    return names.join(reg, "table_name", "left").select("table_name", source.alias("source"))


def column_inventory(spark: SparkSession, schemas: Mapping[str, T.StructType]) -> DataFrame:
    """Columns each content table offers: lower-cased name and type.

    Built from table schemas, so it is as small as the column count.
    """
    rows = [(t, f.name.lower(), f.dataType.simpleString()) for t, s in schemas.items() for f in s.fields]
    schema = "table_name string, column_name string, data_type string"
    return spark.createDataFrame(rows, schema)


def missing_dependencies(
    specs: DataFrame,
    routes: DataFrame,
    inventory: DataFrame,
    delivered: Iterable[str],
    override_tables=("config_loyalty",),
) -> DataFrame:
    """Every reason a spec cannot be served, one row per problem.

    'unregistered' when the registry lacks the table (never for override
    tables); else 'undelivered' when the table cannot be read; else one
    'missing_column' row per distinct key or value name the table lacks,
    compared case-insensitively.  Empty key names are skipped; an empty
    value name is missing.
    """
    delivered = list(delivered)
    routed = specs.select(*SPEC_COLUMNS).join(routes, "table_name", "left")
    is_override = F.col("table_name").isin(*override_tables)
    table_problem = (
        F.when(~is_override & F.col("source").eqNullSafe(F.lit("unregistered")), F.lit("unregistered"))
        .when(~F.col("table_name").isin(*delivered) if delivered else F.lit(True), F.lit("undelivered"))
    )
    checked = routed.withColumn("_table_problem", table_problem)
    table_rows = checked.filter(F.col("_table_problem").isNotNull()).select(
        *SPEC_COLUMNS, F.col("_table_problem").alias("problem"), F.lit(None).cast("string").alias("column_name")
    )
    names = F.array_distinct(F.concat(F.filter("key_cols", lambda k: k != F.lit("")), F.col("value_cols")))
    wanted = checked.filter(F.col("_table_problem").isNull()).select(
        *SPEC_COLUMNS, F.explode(names).alias("column_name")
    )
    # The inventory holds one row per column of a fixed set of tables.
    have = F.broadcast(inventory.select("table_name", F.col("column_name").alias("_have"), F.lit(True).alias("_ok")))
    column_rows = (
        wanted.join(have, (wanted.table_name == have.table_name) & (F.lower(wanted.column_name) == have._have), "left")
        .filter(F.col("_ok").isNull())
        .select(*[wanted[c] for c in SPEC_COLUMNS], F.lit("missing_column").alias("problem"), wanted.column_name)
    )
    return table_rows.unionByName(column_rows)


def run_status(
    runs: DataFrame,
    process: DataFrame,
    market: DataFrame,
    malformed: DataFrame,
    slotted_specs: DataFrame,
    missing: DataFrame,
    broadcast_per_run: bool = False,
) -> DataFrame:
    """Per run: the checks that decide whether its lookup can be built.

    Columns: run_id, status (first failing check, else 'ok'), slots,
    failed_specs, failed_tables, the market and one flag per check.  Each
    joined frame holds at most one row per run; with ``broadcast_per_run``
    (the caller has checked the number of runs) they are broadcast.
    """
    failed = missing.select(*SPEC_COLUMNS).distinct()
    failures = failed.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("failed_specs"),
        F.array_join(F.array_sort(F.collect_list("table_name")), "#").alias("failed_tables"),
    )
    slots = slotted_specs.groupBy("run_id").agg(F.countDistinct("slot_id").alias("slots"))
    bad_defs = malformed.select("run_id").distinct().withColumn("has_malformed", F.lit(True))
    per_run = [
        process.select("run_id", "process_id", "process_name"),
        market.select("run_id", "tpid", "eapid"),
        bad_defs,
        slots,
        failures,
    ]
    s = runs.select("run_id", identity_problem().isNull().alias("valid"))
    for frame in per_run:
        s = s.join(F.broadcast(frame) if broadcast_per_run else frame, "run_id", "left")
    has_market = F.col("tpid").isNotNull() & F.col("eapid").isNotNull()
    malformed_flag = F.coalesce(F.col("has_malformed"), F.lit(False))
    unserved = F.coalesce(F.col("failed_specs"), F.lit(0)) > 0
    status = (
        F.when(~F.coalesce(F.col("valid"), F.lit(False)), F.lit("invalid_identity"))
        .when(F.col("process_id").isNull(), F.lit("no_process"))
        .when(~has_market, F.lit("no_market"))
        .when(malformed_flag, F.lit("malformed"))
        .when(unserved, F.lit("unserved"))
        .otherwise(F.lit("ok"))
    )
    return s.select(
        "run_id",
        status.alias("status"),
        F.coalesce(F.col("slots"), F.lit(0)).cast("bigint").alias("slots"),
        F.coalesce(F.col("failed_specs"), F.lit(0)).cast("bigint").alias("failed_specs"),
        "failed_tables",
        "tpid",
        "eapid",
        "process_id",
        "process_name",
        has_market.alias("has_market"),
        malformed_flag.alias("has_malformed"),
        unserved.alias("has_unserved"),
        # The lookup itself can be built: market, well-formed definitions, servable specs.
        (has_market & ~malformed_flag & ~unserved).alias("buildable"),
    )
