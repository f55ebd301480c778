"""Data-quality reports on a few made-up files, with every expected row written out."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from phonelake.plans.devices import call_level
from phonelake.plans.ingest import ingest
from tests.landing_builder import CHAT_HEADER, at, build_landing

CHATS = [
    ("A", "Jan 9, 1:00 PM", " Ann", "x"),
    ("A", "Dec 31, 11:00 PM", "NA", ""),  # the year before
    (" ", "Nov 1, 1:00 AM", None, "y"),  # late, and in the year before
    ("A", "soon", "Bo", "z"),
    ("A", "n/a", "Bo", "z"),
]


@pytest.fixture(scope="module")
def landing(spark):
    keys = ["Application", "Time", "Text", "Package Id"]
    return build_landing(
        spark,
        [
            (1, "l/a/d/c.csv", CHAT_HEADER, at(10), "chat_rows", CHATS),
            (2, "l/b/d/c.csv", CHAT_HEADER, at(11), "chat_rows", CHATS),
            (3, "l/a/d/c.csv", CHAT_HEADER, at(12), "chat_rows", CHATS),
            (4, "l/a/d/other.csv", CHAT_HEADER, at(12), "chat_rows", [*CHATS[:4], ("A", "N/A", "Bo", "z")]),
            (5, "l/a/d/none.csv", CHAT_HEADER, at(12), "chat_rows", []),
            (6, "l/a/d/keys.csv", keys, at(12), "keylog_rows", [("app", "Jan 1, 1:00 PM", "t", "7"), ("app", None, "t", "1")]),
            (7, "l/a/d/apps.csv", ["Application Name", "Package Name", "Installed Date"], at(12), "app_rows", [("app", "a.b", "Jan 1, 1:00 PM")]),
        ],
    )


def rows(df):
    return {tuple(r) for r in df.collect()}


def test_calls_have_few_levels(spark):
    levels = {r.id: r.level for r in spark.range(1, 70).select("id", call_level(F.col("id")).alias("level")).collect()}
    assert set(levels.values()) == {2, 4, 6, 8}
    assert all(d < 2**k for d, k in levels.items())
