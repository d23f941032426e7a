"""Small hand-built inputs for the lookup job.

All names, markets and values here are invented for the tests.
"""

from __future__ import annotations

import datetime as dt

from slotweave.sources.inputs import LookupInputs
from slotweave.sources.tables import FrameTables

DEF_SCHEMA = ("run_id bigint, module_id int, var_position int, var_source string, var_structure string, "
              "tpid int, eapid int, row_ord bigint")
RUN_SCHEMA = ("run_id bigint, env_type string, job_type string, test_type string, run_date string, "
              "locale_name string, cpgn_type string, brand string, snapshot_flag string, started_utc timestamp")
HOTEL_SCHEMA = "row_ord bigint, tpid int, eapid int, locale string, city string, a int, b int, name string"

START = dt.datetime(2026, 1, 6, 22, 46, 43, tzinfo=dt.timezone.utc)


def run_row(run_id=1, job="prod", test=None, run_date=None, locale="en_us", brand="Brand A", flag="0",
            started=START, env="prod", cpgn="promo"):
    return (run_id, env, job, test, run_date, locale, cpgn, brand, flag, started)


def worked_example_definitions(run_id=1):
    """Two variables of module 7 in market (1, 0)."""
    return [
        (run_id, 7, 1, "m|hotels.city;hotels.locale", "%%hotels.name%% for %%traveler.name%%", 1, 0, 10),
        (run_id, 7, 2, "m|hotels.a;hotels.b", "%%hotels.name%%", 1, 0, 20),
    ]


HOTELS = [
    (1, 1, 0, "en_US", "Rome", 1, 23, "H1"),
    (2, 1, 0, "EN_us", "Rome", 4, 5, "H2"),
    (3, 1, 0, "fr_CA", "Rome", 12, 3, "H3"),
    (4, 1, 0, "en_US", None, 6, 7, "H4"),
    (5, 2, 0, "en_US", "Oslo", 8, 9, "H5"),
]


def make_inputs(spark, definitions, runs=None, hotels=HOTELS, registry=(("hotels", "MAIN", 1),),
                backup=None, process=((1, "proc en_US", "en_US", "Brand A"),)):
    runs = runs if runs is not None else [run_row()]
    content = {"hotels": spark.createDataFrame(list(hotels), HOTEL_SCHEMA)} if hotels is not None else {}
    source = FrameTables(content)
    return LookupInputs(
        runs=spark.createDataFrame(runs, RUN_SCHEMA),
        var_defs=spark.createDataFrame(definitions, DEF_SCHEMA),
        var_defs_backup=spark.createDataFrame(backup if backup is not None else definitions, DEF_SCHEMA),
        registry=spark.createDataFrame(list(registry), "table_name string, server_name string, row_ord int"),
        process_config=spark.createDataFrame(list(process), "id int, process_name string, locale string, brand string"),
        main=source,
        linked=source,
        overrides=source,
        content_tables=("hotels",),
        override_tables=("config_loyalty",),
    )
