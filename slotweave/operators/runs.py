"""Run-level operators: identity checks, locale, process, dates and routing.

Each takes the ``runs`` table (one row per campaign run) and returns one
row per run, so the whole calendar of runs is checked in one pass instead
of one job per run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotweave.functions.timezones import PACIFIC, business_date, format_local_date, parse_iso_date, utc_to_zone

JOB_TYPES = ("prod", "test")
# Test types a non-production run may carry.
TEST_TYPES = ("MANUAL", "BACKUP", "AUTOTEST")
# The six values that locate a run's published output.
PARTITION_COLUMNS = ("env_type", "job_type", "test_type", "launch_date", "locale_name", "cpgn_type")

# Audit log families and their completion and failure messages.
LOG_FAMILY_STATUS = {
    "production": ("Campaign Suppression process completed", "Campaign Suppression process failed"),
    "backup": ("Campaign Suppression process completed", "Campaign Suppression process failed"),
    "live_test": ("Live Test Sends completed", "Live Test Sends failed"),
}


def locale_parts(locale_name: Column) -> tuple[Column, Column]:
    """Country code and canonical locale of a run's locale name.

    'en_nz' gives NZ and en_NZ; a third part is dropped; both are null when
    the name has no '_'.  The language keeps its case.
    """
    parts = F.split(locale_name, "_", -1)
    has_sep = F.instr(locale_name, "_") > 0
    country = F.when(has_sep, F.upper(F.get(parts, 1)))
    locale = F.when(has_sep, F.concat(F.get(parts, 0), F.lit("_"), country))
    return country, locale


def canonical_locale(runs: DataFrame) -> DataFrame:
    country, locale = locale_parts(F.col("locale_name"))
    return runs.select("run_id", country.alias("country"), locale.alias("locale"))


def identity_problem(runs_cols: dict[str, Column] | None = None) -> Column:
    """First problem with a run's identity, or null when it is valid."""
    job, test, run_date = F.col("job_type"), F.col("test_type"), F.col("run_date")
    _, locale = locale_parts(F.col("locale_name"))
    is_test = job == F.lit("test")
    return (
        F.when(~F.coalesce(job.isin(*JOB_TYPES), F.lit(False)), F.lit("bad_job_type"))
        .when(is_test & ~F.coalesce(test.isin(*TEST_TYPES), F.lit(False)), F.lit("bad_test_type"))
        .when(is_test & parse_iso_date(run_date).isNull(), F.lit("bad_run_date"))
        .when(locale.isNull(), F.lit("bad_locale"))
    )


def run_identity_check(runs: DataFrame) -> DataFrame:
    reason = identity_problem()
    return runs.select("run_id", reason.isNull().alias("valid"), reason.alias("reason"))


def resolve_process(runs: DataFrame, process_config: DataFrame) -> DataFrame:
    """Process id and name for each run's canonical locale and brand.

    Both must match exactly; the smallest id wins; null when none matches.
    """
    _, locale = locale_parts(F.col("locale_name"))
    keyed = runs.select("run_id", locale.alias("_locale"), F.col("brand").alias("_brand"))
    candidates = process_config.select(
        F.col("locale").alias("_locale"), F.col("brand").alias("_brand"),
        F.col("id").cast("int").alias("id"), "process_name",
    )
    best = (
        keyed.join(candidates, ["_locale", "_brand"])
        .groupBy("run_id")
        .agg(F.min_by(F.struct("id", "process_name"), F.col("id")).alias("p"))
    )
    return (
        runs.select("run_id")
        .join(best, "run_id", "left")
        .select("run_id", F.col("p.id").alias("process_id"), F.col("p.process_name").alias("process_name"))
    )


def launch_date_column(rollover_after_hour: int | None = None) -> Column:
    """Pacific business date for production runs, else the supplied date."""
    return F.when(
        F.col("job_type") == F.lit("prod"),
        business_date(F.col("started_utc"), PACIFIC, rollover_after_hour),
    ).otherwise(parse_iso_date(F.col("run_date")))


def launch_date(runs: DataFrame, rollover_after_hour: int | None = None) -> DataFrame:
    return runs.select("run_id", launch_date_column(rollover_after_hour).alias("launch_date"))


def format_local_start_date(runs: DataFrame) -> DataFrame:
    return runs.select("run_id", format_local_date(utc_to_zone("started_utc", PACIFIC)).alias("local_date"))


def partition_values(runs: DataFrame) -> DataFrame:
    """Where each valid run's outputs are stored: six partition values.

    The test type is dropped for production runs; runs with equal values in
    all six share one partition.
    """
    return runs.filter(identity_problem().isNull()).select(
        "run_id",
        "env_type",
        "job_type",
        F.when(F.col("job_type") == F.lit("prod"), F.lit(None).cast("string"))
        .otherwise(F.col("test_type")).alias("test_type"),
        launch_date_column().alias("launch_date"),
        "locale_name",
        "cpgn_type",
    )


def log_family() -> Column:
    """Audit log family of a run: production, backup or live_test."""
    return (
        F.when(F.col("job_type") == F.lit("prod"), F.lit("production"))
        .when(F.col("test_type").eqNullSafe(F.lit("BACKUP")), F.lit("backup"))
        .otherwise(F.lit("live_test"))
    )


def _family_status(family: Column, index: int) -> Column:
    expr = None
    for name, statuses in LOG_FAMILY_STATUS.items():
        expr = (F.when if expr is None else expr.when)(family == F.lit(name), F.lit(statuses[index]))
    return expr


def success_status(family: Column) -> Column:
    return _family_status(family, 0)


def failure_status(family: Column) -> Column:
    return _family_status(family, 1)


def route_audit(runs: DataFrame) -> DataFrame:
    family = log_family()
    return runs.select(
        "run_id",
        family.alias("log_family"),
        success_status(family).alias("success_status"),
        failure_status(family).alias("failure_status"),
    )
