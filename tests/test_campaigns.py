"""Messages, checks before sending, recalls and histories against plain loops over the same tables.

Which specs win and which runs succeed is taken from the plan; other tests cover that.
"""

import datetime as dt
import os
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from conftest import data_root, duck
from inputs import START, make_inputs, run_row
from slotweave.functions.parsing import filled_template
from slotweave.operators import runs as R
from slotweave.operators.content import Shape
from slotweave.operators.history import serving_periods
from slotweave.plans import campaigns
from slotweave.plans import queries as q
from slotweave.plans.lookup import LookupPlan
from slotweave.sources.inputs import CONTENT_TABLES, LookupInputs
from slotweave.sources.tables import ParquetTables

ALWAYS = dt.datetime(1, 1, 1, tzinfo=dt.timezone.utc)


def text(row, column):
    value = row[column.lower()]
    if value is None or isinstance(value, str):
        return value.lower() if value and column.lower() == "locale" else value
    return str(value)


def key_of(row, key_cols):
    parts = [text(row, k) for k in key_cols if k]
    return None if None in parts or not parts else "".join(parts)


@pytest.fixture(scope="module")
def folder():
    path = os.path.join(data_root(), "odd")
    return path if os.path.isdir(path) else os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="module")
def markets(folder):
    """Distinct rows of every content table, by table and market."""
    con, found = duck(folder), defaultdict(dict)
    for table in CONTENT_TABLES:
        rows = con.execute(f"SELECT * FROM {table}")
        names = [d[0].lower() for d in rows.description]
        for row in (dict(zip(names, r)) for r in rows.fetchall()):
            found[table, row["tpid"], row["eapid"]][row["row_ord"]] = row
    return found


@pytest.fixture(scope="module")
def plan(spark, folder):
    return LookupPlan(spark, LookupInputs.from_parquet(spark, folder))


@pytest.fixture(scope="module")
def slots(plan):
    return campaigns.slots(plan).collect()


def winners(markets, slot, until=None):
    """The last delivered row of each key in a slot's market, of those that exist at a time."""
    found = {}
    for _, row in sorted(markets[slot.table_name, slot.tpid, slot.eapid].items()):
        if until is None or row.get("updated_utc", ALWAYS) <= until:
            found[key_of(row, slot.key_cols)] = row
    return found


def filled(template, values):
    parts, out = template.split("%%"), ""
    for i, part in enumerate(parts):
        if i % 2 == 0:
            out += part
        elif i == len(parts) - 1:
            out += "%%" + part
        elif part.split(".")[0] == "traveler":
            out += f"%%{part}%%"
        else:
            out += values.get(part.split(".")[1].lower()) or ""
    return out


@pytest.fixture(scope="module")
def travellers(spark, markets, slots):
    """Made-up travellers, each with a row of some of the tables of their run's market."""
    rng, found = random.Random(1), []
    for i in range(300):
        slot = rng.choice(slots)
        rows = {t: rng.choice(list(markets[t, slot.tpid, slot.eapid])) for t in CONTENT_TABLES
                if rng.random() < 0.8 and markets[t, slot.tpid, slot.eapid]}
        found.append((slot.run_id, i, rows if i else None))
    return found


SCHEMA = "run_id bigint, traveller_id bigint, held map<string,bigint>"


def test_messages(spark, plan, markets, slots, travellers):
    templates = {(r.run_id, r.row_ord): r.var_structure for r in plan.snapshot_rows.collect()}
    want = {}
    for run, person, held in travellers:
        for s in (s for s in slots if s.run_id == run):
            row = markets[s.table_name, s.tpid, s.eapid].get((held or {}).get(s.table_name))
            key = row and key_of(row, s.key_cols)
            shown = winners(markets, s)[key] if key is not None else None
            values = {c.lower(): text(shown, c) for c in s.value_cols} if shown else {}
            want[run, person, s.slot_id] = key, filled(templates[run, s.spec_ord], values)
    got = campaigns.personalised_messages(plan, spark.createDataFrame([*travellers, (-1, 1, None)], SCHEMA)).collect()
    assert {tuple(r[:3]): tuple(r[3:]) for r in got} == want and len(got) == len(want)


def test_travellers_get_one_key_for_all_slots_that_read_the_same_place(spark, plan, markets, slots, travellers):
    want = {}
    for run, person, held in travellers:
        for s in (s for s in slots if s.run_id == run):
            row = markets[s.table_name, s.tpid, s.eapid].get((held or {}).get(s.table_name))
            want[run, person, s.table_name, tuple(s.key_cols)] = row and key_of(row, s.key_cols)
    got = campaigns.held_keys(plan, spark.createDataFrame(travellers, SCHEMA), campaigns.slots(plan)).collect()
    assert {(r.run_id, r.traveller_id, r.table_name, tuple(r.key_cols)): r.lookup_key for r in got} == want
    assert len(got) == len(want) < sum(s.run_id == run for run, _, _ in travellers for s in slots)


def test_inserted_text_is_not_searched_again(spark):
    template = "%%t.a%% of %%traveler.n%% %%T.B.c%% %%x.none%% 50%% off"
    df = spark.createDataFrame([(template, {"a": "%%t.b%%", "b": "B%%"}), ("%%t.a%% 50%% off", {"a": None}), ("plain", None)],
                               "t string, v map<string,string>")
    assert [r[0] for r in df.select(filled_template("t", F.col("v"))).collect()] == [
        "%%t.b%% of %%traveler.n%% B%%  50%% off", " 50%% off", "plain"]


def test_recalled_offers(spark, plan, markets, slots, travellers):
    bad = lambda row: row["start_date"] and row["end_date"] and row["end_date"] < row["start_date"]
    want = set()
    for run, person, held in travellers:
        for s in (s for s in slots if s.run_id == run and s.table_name == "offer_content"):
            row = markets[s.table_name, s.tpid, s.eapid].get((held or {}).get(s.table_name))
            key = row and key_of(row, s.key_cols)
            served = winners(markets, s)[key] if key is not None else None
            shown = tuple(sorted(c for c in s.value_cols if served and text(served, c)))
            if served and bad(served) and shown:
                want.add((run, person, s.slot_id, served["row_ord"], served["offer_id"], shown))
    recalled = plan.content_table("offer_content").where("end_date < start_date")
    got = campaigns.content_recall(plan, spark.createDataFrame(travellers, SCHEMA), recalled).collect()
    assert {(*r[:5], tuple(r.shown_columns)) for r in got} == want and len(got) == len(want) > 0


def test_content_before_a_send(plan, markets, slots):
    locale = {r.run_id: r.locale for r in R.canonical_locale(plan.runs).collect()}
    launch = {r.run_id: r.launch_date for r in R.partition_values(plan.runs).collect()}
    want = {}
    for s in slots:
        counts = [0] * 5
        for key, row in winners(markets, s).items():
            if key is not None:
                start, end, day = row.get("start_date"), row.get("end_date"), launch[s.run_id]
                faults = [(row["locale"] or "").strip(" ").lower() != locale[s.run_id].lower(),
                          bool(start and day < start or end and day > end),
                          any(not (text(row, c) or "").strip(" ") for c in s.value_cols)]
                counts = [n + x for n, x in zip(counts, [1, *faults, any(faults)])]
        want[s.run_id, s.slot_id] = tuple(counts)
    got = campaigns.content_send_check(plan).collect()
    assert {tuple(r[:2]): tuple(r[2:]) for r in got} == want and len(got) == len(want)


def test_history_of_keys(spark, folder, markets):
    got = defaultdict(list)
    for r in q.content_history(spark, folder).withColumns({c: F.unix_micros(c) for c in ("valid_from", "valid_to")}).collect():
        got[r.table_name, tuple(r.key_cols), r.tpid, r.eapid].append((r.lookup_key, r.row_ord, r.valid_from, r.valid_to))
    micros = lambda time: round((time - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)) / dt.timedelta(microseconds=1))
    for (table, key_cols, *market), periods in got.items():
        keys, want = defaultdict(list), []
        for row in markets[table, *market].values():
            keys[key_of(row, key_cols)].append(row)
        for key, rows in keys.items():
            if "updated_utc" not in rows[0]:
                want.append((key, max(r["row_ord"] for r in rows), None, None))
                continue
            last = None
            for row in sorted(rows, key=lambda r: (r["updated_utc"], -r["row_ord"])):
                if last is None or row["row_ord"] > last[1]:
                    if last:
                        want.append((*last, micros(row["updated_utc"])))
                    last = key, row["row_ord"], micros(row["updated_utc"])
            want.append((*last, None))
        assert sorted(periods, key=str) == sorted(want, key=str)
    assert len(got) > 20


def test_growth_of_lookups(spark, folder, markets):
    plan = LookupPlan(spark, LookupInputs.from_parquet(spark, folder).with_reruns(ParquetTables(spark, folder).table("reruns")))
    started = {r.run_id: dt.datetime.fromtimestamp(r.s / 1e6, dt.timezone.utc) for r in plan.runs.select(
        "run_id", F.unix_micros("started_utc").alias("s")).collect()}
    slots = defaultdict(list)
    for s in campaigns.slots(plan).collect():
        slots[s.run_id].append(s)
    ok = {r.run_id for r in plan.ok_runs().collect()}
    runs, want = defaultdict(list), {}
    for r in R.partition_values(plan.runs).collect():
        if r.run_id in ok:
            runs[tuple(r[1:])].append((started[r.run_id], r.run_id))

    def lookup(time, run):
        return {(s.slot_id, c, key): text(row, c) for s in slots[run] for key, row in winners(markets, s, time).items() for c in s.value_cols}

    for same in runs.values():
        before = None
        for time, run in sorted(same):
            now = lookup(time, run)
            for entry in (now.keys() | before[1].keys()) if before else ():
                old, new = (before[1].get(entry), now.get(entry))
                change = "added" if entry not in before[1] else "removed" if entry not in now else "changed" if old != new else None
                if change:
                    want[run, before[0], *entry] = change, old, new
            before = run, now
    got = campaigns.lookup_growth(plan).collect()
    assert {tuple(r[:5]): tuple(r[5:]) for r in got} == want and len(got) == len(want) > 0


def test_growth_compares_shared_content_once(spark):
    # Modules 7 and 8 of both runs show the same hotels; module 9 shows another column.
    source = "m|hotels.city"
    defs = [(run, module, 1, source, f"%%hotels.{column}%%", 1, 0, module)
            for run in (1, 2) for module, column in ((7, "name"), (8, "name"), (9, "locale"))]
    runs = [run_row(1), run_row(2, started=START + dt.timedelta(hours=1))]
    compared, members = campaigns.growth_needs(LookupPlan(spark, make_inputs(spark, defs, runs)))
    assert {(r.run_id, r.previous_run_id, r.slot_id, r.column_name, r.sides) for r in compared.collect()} == {
        (2, 1, "7hotelscity1", "name", 3), (2, 1, "9hotelscity1", "locale", 3)}
    assert {(r.slot_id, *r._member) for r in members.collect()} == {
        ("7hotelscity1", "7hotelscity1", "name"), ("7hotelscity1", "8hotelscity1", "name"), ("9hotelscity1", "9hotelscity1", "locale")}


def served_rows(spark):
    """Rows of one market whose key ``a`` repeats over days, made up for the test; every 7th row comes twice."""
    rows = [(i, 1, 0, None if i % 11 == 0 else "ab"[i % 2], START + dt.timedelta(hours=(i * 37) % 100)) for i in range(80)]
    return spark.createDataFrame(rows + rows[::7], "row_ord bigint, tpid int, eapid int, city string, updated_utc timestamp")


def test_keys_with_many_rows_are_served_alike(spark):
    shapes = [Shape("hotels", ("city",))]
    at_once, by_day = (Counter(map(str, serving_periods(served_rows(spark), shapes, large_group=n).collect())) for n in (1000, 0))
    assert at_once == by_day and len(at_once) > 5


def test_history_shuffles_each_key_once(spark):
    plan = serving_periods(served_rows(spark), [Shape("hotels", ("city",))])._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
