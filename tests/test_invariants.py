"""Invariants: parsers against a brute-force reading, and results that do not
depend on input order or partitioning."""

import os

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from compare import spark_rows
from conftest import data_root
from slotweave.functions.parsing import source_keys, source_table, template_columns
from slotweave.plans.lookup import LookupPlan
from slotweave.sources.inputs import LookupInputs
from slotweave.sources.tables import FrameTables


def brute_template_columns(text):
    """Pair '%%' markers from the left, skip traveler placeholders, take the second dotted part."""
    if text is None:
        return None
    marks, i = [], 0
    while True:
        j = text.find("%%", i)
        if j < 0:
            break
        marks.append(j)
        i = j + 2
    names = set()
    for a, b in zip(marks[0::2], marks[1::2]):
        inner = text[a + 2:b]
        parts = inner.split(".")
        if parts[0] == "traveler":
            continue
        names.add(parts[1] if len(parts) > 1 else None)
    return sorted(n for n in names if n is not None) + ([None] if None in names else [])


def brute_source(text):
    if "|" not in text:
        return None, None
    segment = text.split("|")[1]
    table = segment.split(";")[0].split(".")[0]
    keys = [e.split(".")[1] if "." in e else None for e in segment.split(";")]
    return table, keys


TEMPLATE = st.text(alphabet="%.atrvelT x", max_size=24) | st.lists(
    st.sampled_from(["%%", "t.", "a", "traveler.", ".", "x", " ", "%", "b"]), max_size=10).map("".join)
SOURCE = st.lists(st.sampled_from(["c", "|", "t", ".", "a", ";", "b", "u"]), max_size=12).map("".join)


@settings(max_examples=30, deadline=None)
@given(st.lists(TEMPLATE, min_size=1, max_size=20), st.lists(SOURCE, min_size=1, max_size=20))
def test_parsers_match_brute_force(spark, templates, sources):
    df = spark.createDataFrame([(t,) for t in templates], "t string")
    got = [r.v for r in df.select(template_columns("t").alias("v")).collect()]
    assert got == [brute_template_columns(t) for t in templates]
    df = spark.createDataFrame([(s,) for s in sources], "s string")
    got = [(r.t, r.k) for r in df.select(source_table("s").alias("t"), source_keys("s").alias("k")).collect()]
    assert got == [brute_source(s) for s in sources]


def _inputs(spark, folder, shuffle_seed=None):
    base = LookupInputs.from_parquet(spark, folder)
    if shuffle_seed is None:
        return base
    frames = {t: base.main.table(t) for t in base.delivered}
    shuffled = {t: df.orderBy(F.rand(shuffle_seed)).repartition(5) for t, df in frames.items()}
    source = FrameTables(shuffled)

    def shuffle(df):
        return df.orderBy(F.rand(shuffle_seed)).repartition(3)

    return LookupInputs(
        runs=shuffle(base.runs), var_defs=shuffle(base.var_defs), var_defs_backup=shuffle(base.var_defs_backup),
        registry=shuffle(base.registry), process_config=shuffle(base.process_config),
        main=source, linked=source, overrides=source,
    )


def test_lookup_does_not_depend_on_order_or_partitioning(spark):
    folder = os.path.join(data_root(), "sf0.001")
    plain = LookupPlan(spark, _inputs(spark, folder))
    expected = spark_rows(plain.build_lookup)
    summary = spark_rows(plain.summary())
    for seed in (1, 2):
        other = LookupPlan(spark, _inputs(spark, folder, seed))
        assert spark_rows(other.build_lookup) == expected
        assert spark_rows(other.summary()) == summary


def test_lookup_key_is_unique(spark):
    folder = os.path.join(data_root(), "sf0.001")
    lookup = LookupPlan(spark, _inputs(spark, folder)).build_lookup
    dupes = lookup.groupBy("run_id", "slot_id", "column_name", "lookup_key").count().filter("count > 1")
    assert dupes.count() == 0
