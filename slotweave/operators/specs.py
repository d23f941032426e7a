"""From variable definitions to lookup specs.

A *spec* says which content table a template variable reads, by which key
columns, and which value columns its template uses.  A *slot* is the
identifier the published lookup files a spec under.  Everything here works
on all runs at once; the only shuffles are the de-duplicating aggregations,
which combine map-side before exchanging rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotweave.functions.parsing import (
    DEFAULT_SKIP_PREFIXES,
    has_null_element,
    source_keys,
    source_table,
    template_columns,
)
from slotweave.functions.text import slot_id

DEFINITION_COLUMNS = ("run_id", "module_id", "var_position", "var_source", "var_structure")
SPEC_COLUMNS = ("run_id", "module_id", "var_position", "table_name", "key_cols", "value_cols")
# Value of the snapshot flag that selects the backup definitions.
BACKUP_FLAG = "1"


def select_snapshot(runs: DataFrame, live: DataFrame, backup: DataFrame, force: str | None = None,
                    broadcast_runs: bool = False) -> DataFrame:
    """Each run's definition rows from its chosen snapshot.

    A run whose ``snapshot_flag`` is exactly '1' reads ``backup``; any other
    value, null included, reads ``live``.  ``force`` ('live' or 'backup')
    reads one snapshot for every run, ignoring the flag.  Rows of runs not in
    ``runs`` are never returned.  ``broadcast_runs`` broadcasts the run ids,
    for callers that have checked how many there are.
    """
    def ids(df: DataFrame) -> DataFrame:
        df = df.select("run_id")
        return F.broadcast(df) if broadcast_runs else df

    is_backup = F.coalesce(F.col("snapshot_flag") == F.lit(BACKUP_FLAG), F.lit(False))
    if force == "live":
        return live.join(ids(runs), "run_id", "left_semi")
    if force == "backup":
        return backup.join(ids(runs), "run_id", "left_semi")
    if force is not None:
        raise ValueError(f"force must be 'live', 'backup' or None, not {force!r}")
    live_runs = ids(runs.filter(~is_backup))
    backup_runs = ids(runs.filter(is_backup))
    return live.join(live_runs, "run_id", "left_semi").unionByName(backup.join(backup_runs, "run_id", "left_semi"))


def resolve_market(runs: DataFrame, definitions: DataFrame) -> DataFrame:
    """Each run's market: ``(tpid, eapid)`` of its first definition with both.

    "First" is the smallest ``row_ord``.  Runs with no such row get nulls.
    """
    firsts = (
        definitions.filter(F.col("tpid").isNotNull() & F.col("eapid").isNotNull())
        .groupBy("run_id")
        .agg(F.min_by(F.struct("tpid", "eapid"), F.col("row_ord")).alias("m"))
    )
    return (
        runs.select("run_id")
        .join(firsts, "run_id", "left")
        .select("run_id", F.col("m.tpid").alias("tpid"), F.col("m.eapid").alias("eapid"))
    )


def sourced_definitions(definitions: DataFrame) -> DataFrame:
    """Definitions that name a source, reduced to the columns specs need."""
    return definitions.filter(F.col("var_source").isNotNull()).select(*DEFINITION_COLUMNS, "row_ord")


def distinct_definitions(sourced: DataFrame) -> DataFrame:
    """One row per distinct definition, with its latest delivery position."""
    return sourced.groupBy(*DEFINITION_COLUMNS).agg(F.max("row_ord").alias("def_ord"))


def parsed_definitions(distinct: DataFrame, skip_prefixes=DEFAULT_SKIP_PREFIXES) -> DataFrame:
    """Distinct definitions with their parse and the checks on it.

    Adds ``table_name``, ``key_cols``, ``value_cols``, ``usable`` (the
    definition names a table, a key and a column) and ``reason`` (why the
    job must reject it, or null).  Reasons are tested in order:
    ``null_template``, ``bad_key`` (a key entry without a '.'),
    ``bad_placeholder`` (a placeholder without a '.'), ``no_usable_key``
    (every key name is empty).
    """
    keys = source_keys(F.col("var_source"))
    values = template_columns(F.col("var_structure"), skip_prefixes)
    parsed = distinct.select(
        *DEFINITION_COLUMNS,
        "def_ord",
        source_table(F.col("var_source")).alias("table_name"),
        keys.alias("key_cols"),
        values.alias("value_cols"),
    )
    k, v = F.col("key_cols"), F.col("value_cols")
    reason = (
        F.when(F.col("var_structure").isNull(), F.lit("null_template"))
        .when(F.coalesce(has_null_element(k), F.lit(False)), F.lit("bad_key"))
        .when(F.coalesce(has_null_element(v), F.lit(False)), F.lit("bad_placeholder"))
        .when((F.size(k) > 0) & F.forall(k, lambda e: e == F.lit("")), F.lit("no_usable_key"))
    )
    usable = (
        F.col("table_name").isNotNull()
        & F.coalesce(F.array_join(k, "##") != F.lit(""), F.lit(False))
        & F.coalesce(F.array_join(v, "##") != F.lit(""), F.lit(False))
    )
    return parsed.withColumns({"usable": usable, "reason": reason})


def parse_definitions(parsed: DataFrame) -> DataFrame:
    """Parsed definitions that name a usable source, malformed ones included."""
    return parsed.filter("usable").select(*DEFINITION_COLUMNS, "table_name", "key_cols", "value_cols", "def_ord")


def malformed_definitions(parsed: DataFrame) -> DataFrame:
    """Definitions the job must reject, each with its first reason."""
    return parsed.filter(F.col("reason").isNotNull()).select(*DEFINITION_COLUMNS, "reason")


def distinct_specs(parsed: DataFrame) -> DataFrame:
    """One row per distinct spec of a run, with the latest ``def_ord`` behind it."""
    return (
        parsed.filter(F.col("usable") & F.col("reason").isNull())
        .groupBy(*SPEC_COLUMNS)
        .agg(F.max("def_ord").alias("spec_ord"))
    )


def compile_specs(specs: DataFrame, override_tables=("config_loyalty",)) -> DataFrame:
    return specs.withColumn("is_override", F.col("table_name").isin(*override_tables))


def with_slot_ids(specs: DataFrame) -> DataFrame:
    sid = slot_id(F.col("module_id"), F.col("table_name"), F.col("key_cols"), F.col("var_position"))
    return specs.withColumn("slot_id", sid)


def last_spec_per_slot(slotted: DataFrame) -> DataFrame:
    """The spec with the greatest ``spec_ord`` for each run's slot id.

    The losers' value columns are not merged into the winner.
    """
    winner = F.max_by(
        F.struct("module_id", "var_position", "table_name", "key_cols", "value_cols", "spec_ord"),
        F.col("spec_ord"),
    )
    return slotted.groupBy("run_id", "slot_id").agg(winner.alias("w")).select("run_id", "slot_id", "w.*")


def overwritten_specs(slotted: DataFrame, winners: DataFrame) -> DataFrame:
    """Specs that lose their slot id to a later spec of the same run."""
    w = winners.select(
        "run_id", "slot_id",
        F.struct("module_id", "var_position", "table_name", "key_cols", "value_cols").alias("_win"),
        F.col("value_cols").alias("_win_cols"),
        F.col("spec_ord").alias("winner_spec_ord"),
    )
    mine = F.struct("module_id", "var_position", "table_name", "key_cols", "value_cols")
    return (
        slotted.join(w, ["run_id", "slot_id"])
        .filter(~mine.eqNullSafe(F.col("_win")))
        .select(
            "run_id", "slot_id", "module_id", "var_position", "table_name", "key_cols", "value_cols",
            "winner_spec_ord",
            F.array_sort(F.array_except(F.col("value_cols"), F.col("_win_cols"))).alias("lost_cols"),
        )
    )


def required_tables(specs: DataFrame) -> DataFrame:
    return specs.select("run_id", "table_name").distinct()


def classify_tables(required: DataFrame, override_tables=("config_loyalty",)) -> DataFrame:
    kind = F.when(F.col("table_name").isin(*override_tables), F.lit("override")).otherwise(F.lit("content"))
    return required.select("run_id", "table_name", kind.alias("kind"))
