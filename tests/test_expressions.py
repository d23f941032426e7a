"""Column functions on hand-written inputs, odd ones included."""

import datetime as dt
import decimal

import pytest
from pyspark.sql import functions as F

from slotweave.functions.parsing import source_keys, source_table, template_columns
from slotweave.functions.text import composite_key, slot_id, value_text
from slotweave.functions.timezones import INDIA, PACIFIC, business_date, parse_iso_date, utc_to_zone

# Source expressions and templates below are made up for the test, odd ones included.
SOURCES = [
    ("m|t.a", "t", ["a"]),
    ("m|t.a;t.b", "t", ["a", "b"]),
    ("m|t.b;u.a;t.b", "t", ["b", "a", "b"]),
    ("m|t.a.x|u.z", "t", ["a"]),
    ("m|t.a;t.", "t", ["a", ""]),
    ("m|.a", "", ["a"]),
    ("t.a", None, None),
    ("", None, None),
    ("m|t.", "t", [""]),
    ("m|t.;t.", "t", ["", ""]),
    ("m|t.a;", "t", ["a", None]),
    ("m|t", "t", [None]),
    ("m|", "", [None]),
    ("c|t.a;u.b", "t", ["a", "b"]),
]

TEMPLATES = [
    ("%%t.b%% %%t.a%% %%t.b%%", ["a", "b"]),
    ("%%t.a%%%%t.b%%", ["a", "b"]),
    ("%%traveler.n%% %%t.a%%", ["a"]),
    ("%%Traveler.n%%", ["n"]),
    ("%%u.a.x%%", ["a"]),
    ("%%t.a%% 50%% off", ["a"]),
    ("%%%t.a%%", ["a"]),
    ("plain", []),
    ("%%traveler%%", []),
    ("%%t.%%", [""]),
    ("%%t.%% %%t.a%%", ["", "a"]),
    ("50%% off %%t.a%%", [None]),
    ("%%name%%", [None]),
    ("%%%%", [None]),
    ("<p>%%t.x\nmore.y%%</p>", ["x\nmore"]),
    ("%%t.Z%% %%t.a%% %%t.é%%", ["Z", "a", "é"]),
    (None, None),
]


def test_source_table_and_keys(spark):
    df = spark.createDataFrame([(s,) for s, _, _ in SOURCES], "var_source string")
    got = {r.var_source: (r.t, r.k) for r in df.select(
        "var_source", source_table("var_source").alias("t"), source_keys("var_source").alias("k")).collect()}
    for s, table, keys in SOURCES:
        assert got[s] == (table, keys), s


def test_template_columns(spark):
    df = spark.createDataFrame([(s,) for s, _ in TEMPLATES], "var_structure string")
    got = [(r.var_structure, r.v) for r in df.select(
        "var_structure", template_columns("var_structure").alias("v")).collect()]
    assert got == [(s, v) for s, v in TEMPLATES]


def test_template_columns_custom_skip(spark):
    df = spark.createDataFrame([("%%recipient.n%% %%traveler.c%%",)], "s string")
    assert df.select(template_columns("s", ("recipient",)).alias("v")).first().v == ["c"]


def test_slot_id_and_composite_key(spark):
    df = spark.createDataFrame(
        [(7, "hotels", ["city", "locale"], 1), (7, "hotels", ["a", "", "b"], 2), (None, "t", ["k"], None)],
        "m int, t string, k array<string>, p int",
    )
    got = [r.s for r in df.select(slot_id(F.col("m"), F.col("t"), F.col("k"), F.col("p")).alias("s")).collect()]
    assert got == ["7hotelscitylocale1", "7hotelsab2", "NonetkNone"]
    keys = spark.createDataFrame([(1, 23), (12, 3), (None, 4)], "a int, b int").select(
        composite_key(F.col("a").cast("string"), F.col("b").cast("string")).alias("k"))
    assert [r.k for r in keys.collect()] == ["123", "123", None]


def test_value_text(spark):
    df = spark.createDataFrame(
        [(4.0, decimal.Decimal("65.1"), dt.date(2026, 1, 5), 12, 1e7, 2.5)],
        "d double, m decimal(12,2), day date, n bigint, big double, half double",
    )
    row = df.select(*[value_text(F.col(c), df.schema[c].dataType).alias(c) for c in df.columns]).first()
    assert row.asDict() == {"d": "4.0", "m": "65.10", "day": "2026-01-05", "n": "12", "big": "10000000.0",
                            "half": "2.5"}


LAUNCH_CASES = [
    # UTC instant, Pacific wall time, India wall time, launch date, launch date with rollover after 20h
    ("2024-01-16 04:59:59", "2024-01-15 20:59:59", "2024-01-16 10:29:59", "2024-01-15", "2024-01-15"),
    ("2024-01-16 05:00:00", "2024-01-15 21:00:00", "2024-01-16 10:30:00", "2024-01-15", "2024-01-16"),
    ("2024-01-16 08:00:00", "2024-01-16 00:00:00", "2024-01-16 13:30:00", "2024-01-16", "2024-01-16"),
    ("2024-03-10 10:00:00", "2024-03-10 03:00:00", "2024-03-10 15:30:00", "2024-03-10", "2024-03-10"),
    ("2024-07-16 04:00:00", "2024-07-15 21:00:00", "2024-07-16 09:30:00", "2024-07-15", "2024-07-16"),
]


@pytest.mark.parametrize("session_zone", ["UTC", "America/New_York"])
def test_time_zones_ignore_session_zone(spark, session_zone):
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", session_zone)
    try:
        rows = [(c[0],) for c in LAUNCH_CASES]
        df = spark.createDataFrame(rows, "u string").select(
            F.concat(F.col("u"), F.lit("Z")).cast("timestamp").alias("ts"))
        got = df.select(
            utc_to_zone("ts", PACIFIC).cast("string").alias("p"),
            utc_to_zone("ts", INDIA).cast("string").alias("i"),
            business_date("ts").cast("string").alias("d"),
            business_date("ts", PACIFIC, 20).cast("string").alias("r"),
        ).collect()
        assert [(r.p, r.i, r.d, r.r) for r in got] == [c[1:] for c in LAUNCH_CASES]
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def test_parse_iso_date(spark):
    texts = ["2026-01-11", "2026/01/11", "2026-02-30", "2026-1-5", " 2026-01-11", None, "20260111"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.d for r in df.select(parse_iso_date("t").alias("d")).collect()]
    assert got == [dt.date(2026, 1, 11), None, None, None, None, None, None]
