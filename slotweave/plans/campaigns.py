"""Uses of the lookup: messages to travellers, checks before a send, and what to do after a faulty one.

All take a :class:`~slotweave.plans.lookup.LookupPlan`.  Travellers are a table of
``run_id``, ``traveller_id`` and ``held``, a map from the name of a content table to the
``row_ord`` of the row that the traveller holds there, such as the offer booked.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slotweave.functions.parsing import filled_template
from slotweave.operators import content as C
from slotweave.operators import runs as R
from slotweave.operators.history import serves_at, serving_periods
from slotweave.plans.lookup import LookupPlan
from slotweave.plans.versions import PLACE

# A template is about as long as this many other rows that are sent to all tasks.
TEMPLATE_WEIGHT = 10


def slots(plan: LookupPlan) -> DataFrame:
    """The slots of every successful run, with its market and their specs."""
    runs = plan.status.where("status = 'ok'").select("run_id", "tpid", "eapid")
    return plan.winners.join(F.broadcast(runs) if plan.few_runs else runs, "run_id")


def _shapes(plan: LookupPlan, wanted: DataFrame) -> tuple[dict[str, list[C.Shape]], int]:
    """Key shapes per table that slots need, and the number of slot columns."""
    return plan.shapes(wanted.select("run_id", *PLACE, F.explode("value_cols").alias("column_name")).withColumn(
        "column_lower", F.lower("column_name")))


def held_keys(plan: LookupPlan, travellers: DataFrame, wanted: DataFrame) -> DataFrame:
    """One row per traveller and place that ``wanted`` slots of their run read, with the ``lookup_key`` of the row held there.

    The key is null if they hold no row in the place's table, or if a part of the row's key is null.
    """
    by_table, columns = _shapes(plan, wanted)
    # Many slots of a run read the same place.
    places = wanted.select("run_id", *PLACE).distinct()
    asked = C.attach(places, travellers, columns, ["run_id"], plan.salt_buckets(), spread=["traveller_id"]).withColumn(
        "row_ord", F.col("held")[F.col("table_name")]).drop("held")
    keys = []
    for table, shapes in by_table.items():
        rows, _ = C.explode_shapes(plan.content_table(table), shapes)
        name, key_cols = C.shape_labels(shapes)
        keys.append(rows.select(name.alias("table_name"), key_cols.alias("key_cols"), "tpid", "eapid", "row_ord", "lookup_key"))
    if not keys:
        return asked.withColumn("lookup_key", F.lit(None).cast("string")).drop("row_ord")
    # Copies of a row have the same key.
    return asked.join(C.union_all(keys).dropDuplicates([*PLACE, "row_ord"]), [*PLACE, "row_ord"], "left").drop("row_ord")


def _winners(plan: LookupPlan, wanted: DataFrame) -> DataFrame | None:
    by_table, _ = _shapes(plan, wanted)
    return C.union_all([C.winning_rows(plan.content_table(t), shapes) for t, shapes in by_table.items()])


def personalised_messages(plan: LookupPlan, travellers: DataFrame) -> DataFrame:
    """Fill in every message variable of each traveller.

    Returns (run_id, traveller_id, slot_id, lookup_key, message) with one row per traveller and slot of
    their run.  A placeholder shows the value that the lookup has for the traveller's key, and nothing if
    it has none.  Travellers of runs that failed get no rows.
    """
    wanted = slots(plan)
    asked = held_keys(plan, travellers, wanted)
    content = _winners(plan, wanted)
    if content is None:
        served = asked.withColumn("values", F.lit(None).cast("map<string,string>"))
    else:
        served = asked.join(content.drop("row_ord"), [*PLACE, "lookup_key"], "left")
    # Repeated definitions are copies.
    templates = plan.snapshot_rows.select("run_id", F.col("row_ord").alias("spec_ord"), "var_structure").dropDuplicates(["run_id", "spec_ord"])
    variables = plan._keep(wanted.join(templates, ["run_id", "spec_ord"]).select("run_id", *PLACE, "slot_id", "var_structure"))
    # Slots and their templates come last, so that all joins before have one row for the slots that read the same place.
    return C.attach(variables, served, variables.count() * TEMPLATE_WEIGHT, ["run_id", *PLACE], plan.salt_buckets(), spread=["traveller_id"]).select(
        "run_id", "traveller_id", "slot_id", "lookup_key", filled_template("var_structure", F.col("values")).alias("message"))


def content_recall(plan: LookupPlan, travellers: DataFrame, recalled: DataFrame, table: str = "offer_content",
                   id_col: str = "offer_id") -> DataFrame:
    """Find every traveller whose message shows one of the ``recalled`` rows of a content table.

    Returns (run_id, traveller_id, slot_id, row_ord, <id_col>, shown_columns).  What counts is the row that serves
    the traveller's key, not the one that they hold.  A row of which every value is null or empty shows nothing.
    """
    bad = recalled.select("row_ord", id_col).dropDuplicates(["row_ord"])
    wanted = slots(plan).where(F.col("table_name") == table)
    content = _winners(plan, wanted)
    if content is None:
        return plan.spark.createDataFrame([], f"run_id bigint, traveller_id bigint, slot_id string, row_ord bigint, {id_col} bigint, "
                                              "shown_columns array<string>")
    # Few keys are served by recalled rows, so these are picked before travellers join them.
    faulty = content.where(F.col("lookup_key").isNotNull()).join(bad, "row_ord")
    found = held_keys(plan, travellers, wanted).join(faulty, [*PLACE, "lookup_key"])
    readers = wanted.select("run_id", *PLACE, "slot_id", "value_cols")
    asked = C.attach(readers, found, readers.count(), ["run_id", *PLACE], plan.salt_buckets(), spread=["traveller_id"])
    shown = F.array_sort(F.filter("value_cols", lambda c: F.coalesce(F.col("values")[F.lower(c)], F.lit("")) != ""))
    return asked.withColumn("shown_columns", shown).where(F.size("shown_columns") > 0).select(
        "run_id", "traveller_id", "slot_id", "row_ord", id_col, "shown_columns")


def content_send_check(plan: LookupPlan) -> DataFrame:
    """Count per slot the keys whose content recipients shouldn't see.

    Returns (run_id, slot_id, keys, other_locale, out_of_date, incomplete, faulty) for every slot of the
    successful runs.  A key's winning row is at fault if its locale isn't the run's, if the launch date is
    outside its dates, or if a value that the slot shows is null or blank; ``faulty`` counts each key once.
    """
    wanted = slots(plan)
    _, locale = R.locale_parts(F.col("locale_name"))
    dates = R.partition_values(plan.runs).select("run_id", "launch_date")
    wanted = wanted.join(plan.runs.select("run_id", F.lower(locale).alias("run_locale")), "run_id").join(dates, "run_id")
    by_table, columns = _shapes(plan, wanted)
    counted = []
    for table, shapes in by_table.items():
        df = plan.content_table(table)
        have = {c.lower(): c for c in df.columns}
        column = lambda name, kind: F.col(have[name]).cast(kind) if name in have else F.lit(None).cast(kind)
        keep = [F.lower(F.trim(column("locale", "string"))).alias("locale"), column("start_date", "date").alias("start_date"),
                column("end_date", "date").alias("end_date")]
        blank = F.filter(F.map_keys("values"), lambda c: F.trim(F.coalesce(F.col("values")[c], F.lit(""))) == "")
        # Keys that no run can tell apart are counted together, before the runs' own dates and languages come in.
        counted.append(C.winning_rows(df, shapes, keep).where(F.col("lookup_key").isNotNull()).groupBy(
            *PLACE, "locale", "start_date", "end_date", blank.alias("blank")).agg(F.count(F.lit(1)).alias("n")))
    keys = ("keys", "other_locale", "out_of_date", "incomplete", "faulty")
    if not counted:
        return wanted.select("run_id", "slot_id", *[F.lit(0).cast("bigint").alias(k) for k in keys])
    checked = C.attach(wanted, C.union_all(counted), columns, PLACE, plan.salt_buckets(), spread=["locale", "start_date", "end_date", "blank"])
    faults = {
        "other_locale": ~F.col("locale").eqNullSafe(F.col("run_locale")),
        "out_of_date": F.coalesce(F.col("launch_date") < F.col("start_date"), F.lit(False))
        | F.coalesce(F.col("launch_date") > F.col("end_date"), F.lit(False)),
        "incomplete": F.arrays_overlap("blank", F.transform("value_cols", lambda c: F.lower(c))),
    }
    faults["faulty"] = reduce(lambda a, b: a | b, faults.values())
    sums = checked.groupBy("run_id", "slot_id").agg(
        F.sum("n").alias("keys"), *[F.sum(F.when(fault, F.col("n")).otherwise(0)).alias(name) for name, fault in faults.items()])
    return wanted.select("run_id", "slot_id").join(sums, ["run_id", "slot_id"], "left").select(
        "run_id", "slot_id", *[F.coalesce(k, F.lit(0)).cast("bigint").alias(k) for k in keys])


def lookups_at_start(plan: LookupPlan) -> tuple[DataFrame, DataFrame]:
    """The lookup of each successful run as content stood when it started: later content doesn't exist yet.

    Returns what each slot column shows as of its run's start, and the periods for which content rows served their keys, as
    :meth:`~slotweave.plans.versions.VersionedLookups.write_shared` takes them.  Content is read once for all runs.
    """
    runs = plan.runs.join(plan.ok_runs(), "run_id").select("run_id", F.col("started_utc").alias("as_of"))
    needs = plan.needs(buildable_only=True).join(runs, "run_id")
    by_table, _ = plan.shapes(needs)
    periods = C.union_all([serving_periods(plan.content_table(t), shapes, with_values=True) for t, shapes in by_table.items()])
    return needs, plan.no_rows() if periods is None else periods


def growth_needs(plan: LookupPlan) -> tuple[DataFrame, DataFrame]:
    """What :func:`lookup_growth` has to compare, and the slot columns that each comparison stands for.

    The first has one row per slot column and place of its content, with ``sides``: 1 if only the run reads it
    there, 2 if only the run before it does, 3 if both do.
    """
    runs = plan.runs.join(plan.ok_runs(), "run_id")
    before = Window.partitionBy(*R.PARTITION_COLUMNS).orderBy("started_utc", "run_id")
    pairs = R.partition_values(runs).join(runs.select("run_id", "started_utc"), "run_id").select(
        "run_id", F.lag("run_id").over(before).alias("previous_run_id"), "started_utc", F.lag("started_utc").over(before).alias("previous_utc"),
    ).where("previous_run_id is not null")
    needs = plan.needs(buildable_only=True)
    same = ["slot_id", "column_name"]
    place = [*PLACE, "column_lower"]
    side = lambda run, mark: pairs.join(needs.withColumnRenamed("run_id", run), run).select(
        "run_id", "previous_run_id", "started_utc", "previous_utc", *same, *place, F.lit(mark).alias("side"))
    # A column that both runs read from the same place is one need with two sides.
    asked = side("run_id", 1).union(side("previous_run_id", 2)).groupBy(
        "run_id", "previous_run_id", "started_utc", "previous_utc", *same, *place).agg(F.sum("side").alias("sides"))
    # Slot columns of a run that read the same content in both lookups change in the same way, so one of them is compared for all.
    reads = F.array_sort(F.collect_list(F.struct(*place, "sides")).over(Window.partitionBy("run_id", *same)))
    alike = Window.partitionBy("run_id", "_reads")
    asked = plan._keep(asked.withColumn("_reads", reads).withColumn("_first", F.min(F.struct(*same)).over(alike)))
    members = asked.select("run_id", "_first.*", F.struct(*same).alias("_member")).distinct()
    return asked.where(F.struct(*same) == F.col("_first")).drop("_reads", "_first"), members


def lookup_growth(plan: LookupPlan) -> DataFrame:
    """How each successful run's lookup differs from that of the run before it with the same identity.

    Every lookup is taken as of its run's start: later content doesn't exist yet.  Returns (run_id, previous_run_id,
    slot_id, column_name, lookup_key, change, old_value, new_value), where ``change`` is 'added', 'removed' or 'changed'.

    Content is read once for all runs, as the periods for which each row served its key.
    """
    same = ["slot_id", "column_name"]
    asked, members = growth_needs(plan)
    by_table, total = plan.shapes(asked)
    schema = ("run_id bigint, previous_run_id bigint, slot_id string, column_name string, lookup_key string, change string, "
              "old_value string, new_value string")
    periods = C.union_all([serving_periods(plan.content_table(t), shapes, with_values=True) for t, shapes in by_table.items()])
    if periods is None:
        return plan.spark.createDataFrame([], schema)
    now = serves_at("started_utc") & F.col("sides").isin(1, 3)
    then = serves_at("previous_utc") & F.col("sides").isin(2, 3)
    # A row that serves both lookups changes nothing, so only the others go on.
    entries = C.attach(asked, periods, total, PLACE, plan.salt_buckets()).withColumns({"now": now, "then": then}).where("now != then").select(
        "run_id", "previous_run_id", *same, "lookup_key", "now", F.col("values")[F.col("column_lower")].alias("value"))
    new, old = F.col("now"), ~F.col("now")
    sides = entries.groupBy("run_id", "previous_run_id", *same, "lookup_key").agg(
        F.max(new).alias("new"), F.max(old).alias("old"),
        F.max(F.when(new, F.col("value"))).alias("new_value"), F.max(F.when(old, F.col("value"))).alias("old_value"))
    change = F.when(~F.col("old"), "added").when(~F.col("new"), "removed").otherwise("changed")
    changed = sides.where(~(F.col("new") & F.col("old") & F.col("new_value").eqNullSafe(F.col("old_value")))).withColumn("change", change)
    return C.attach(members, changed, members.count(), ["run_id", *same], plan.salt_buckets(), spread=["lookup_key"]).select(
        "run_id", "previous_run_id", "_member.*", "lookup_key", "change", "old_value", "new_value")
