"""Column functions against hand-made cells, including odd ones."""

import datetime as dt

from pyspark.sql import functions as F

from phonelake.functions.cells import clean_cell, normalize_header_name
from phonelake.functions.display import clock_time, initial, initials, like_folded, long_time, preview
from phonelake.functions.numbers import parse_duration, parse_package_id
from phonelake.functions.times import parse_export_time
from phonelake.sources.manifest import is_admitted, routed_table


def one_col(spark, values, expr, kind="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {kind}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_clean_cell_tokens_and_padding(spark):
    cells = ["NA", " NA ", "0123", "\ta\n", " a　", "  ", "-", "none", None, "", "x\u001cy\u001f", "a  b"]
    assert one_col(spark, cells, clean_cell) == [None, "NA", "0123", "a", "a", "", "-", "none", None, None, "x\u001cy", "a  b"]


def test_normalize_header_name(spark):
    got = one_col(spark, ["Duration (Sec)", " Time", "From/To", "SMS Type", "Email Id"], normalize_header_name)
    assert got == ["duration_(sec)", "_time", "from/to", "sms_type", "email_id"]


def test_parse_export_time(spark):
    cells = [
        "Jan 05, 03:07 PM",
        "jan 5, 3:7 pm",
        "Dec 31, 12:00 AM",
        "Jun 1, 12:00 PM",
        "Feb 29, 01:00 AM",
        "Jan 5, 13:07 PM",
        "January 5, 3:07 PM",
        "2024-01-05 15:07:00",
        "",
        "unknown",
        "  Mar   10,  2:30 AM ",
        "Jan 5, 0:30 AM",
    ]
    got = one_col(spark, cells, lambda c: parse_export_time(c))
    d = dt.datetime
    assert got == [
        d(1900, 1, 5, 15, 7),
        d(1900, 1, 5, 15, 7),
        d(1900, 12, 31, 0, 0),
        d(1900, 6, 1, 12, 0),
        None,
        None,
        None,
        None,
        None,
        None,
        d(1900, 3, 10, 2, 30),
        None,
    ]
    leap = one_col(spark, ["Feb 29, 01:00 AM", "Mar 10, 2:30 AM"], lambda c: parse_export_time(c, 2024))
    assert leap == [d(2024, 2, 29, 1, 0), d(2024, 3, 10, 2, 30)]


def test_parse_time_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = one_col(spark, ["Mar 10, 2:30 AM"], lambda c: parse_export_time(c, 2024))
        assert got == [dt.datetime(2024, 3, 10, 2, 30)]
        ts = spark.createDataFrame([(dt.datetime(2024, 3, 10, 2, 30),)], "t timestamp_ntz")
        assert ts.select(long_time("t"), clock_time("t")).first() == ("Mar 10, 02:30 AM", "2:30 AM")
    finally:
        spark.conf.unset("spark.sql.session.timeZone")


def test_parse_duration(spark):
    cells = ["45 Sec", "1 Min & 30 Sec", "-5", "1.5", None, "abc", "9" * 25, "45s", "٤٥", "0"]
    assert one_col(spark, cells, parse_duration) == [45, 130, 5, 15, 0, 0, None, 45, 0, 0]


def test_parse_package_id(spark):
    cells = ["5", "+7", "-1", "3.0", "12a", "n/a", None, "9" * 25]
    assert one_col(spark, cells, parse_package_id) == [5, 7, -1, None, None, None, None, None]


def test_display_columns(spark):
    names = ["ann  b lee", "ßo", "", None, "\U0001f600x y"]
    assert one_col(spark, names, initial) == ["A", "SS", "", "", "\U0001f600"]
    assert one_col(spark, names, initials) == ["ABL", "SS", "", "", "\U0001f600Y"]
    texts = ["a" * 31, None, "\U0001f600" * 31]
    assert one_col(spark, texts, lambda c: preview(c)) == ["a" * 30, "", "\U0001f600" * 30]
    times = [dt.datetime(1900, 1, 5, 15, 7), dt.datetime(1900, 1, 5, 0, 0), None]
    assert one_col(spark, times, long_time, "timestamp_ntz") == ["Jan 05, 03:07 PM", "Jan 05, 12:00 AM", None]
    assert one_col(spark, times, clock_time, "timestamp_ntz") == ["3:07 PM", "12:00 AM", "Invalid Date"]


def test_like_folded(spark):
    def hits(term, values):
        return one_col(spark, values, lambda c: like_folded(c, term), "string")

    assert hits("HEL_O", ["hello", "HELLO", "help"]) == [True, True, False]
    assert hits("école", ["École", "école"]) == [False, True]
    assert hits("a\\b", ["a\\b", "ab"]) == [True, False]
    assert hits("a_b", ["a\nb"]) == [True]
    assert hits("50%", ["50", "x50y"]) == [True, True]
    assert hits("x", [None]) == [False]


def test_admission_and_routing(spark):
    paths = ["l/a.csv", "l/A.CSV", "l/a.b.xlsx", "l/a.xls", "l/csv", "l/a.csv.gz", "l/_x.csv", "l/a.txt"]
    assert one_col(spark, paths, is_admitted) == [True, True, True, False, False, False, True, False]
    headers = [
        ["Application", "Time", "Text"],
        ["Messenger", "Time", "Sender", "Text"],
        ["Messenger", " Time", "Sender", "Text"],
        ["Application", "Messenger", "Time", "Sender", "Text"],
        ["Call Type", "Time", "From To", "Duration (Sec)", "Location", "Name"],
        ["Foo", "Bar"],
        [],
    ]
    df = spark.createDataFrame([(h,) for h in headers], "h array<string>")
    got = [r[0] for r in df.select(routed_table(F.transform("h", normalize_header_name))).collect()]
    assert got == ["keylogs", "chat_messages", None, "keylogs", "calls", None, None]


def test_strict_routing_needs_every_stored_column(spark):
    headers = [
        ["Messenger", "Time", "Sender", "Text"],
        ["messenger", "time", "time_dt", "sender", "text", "contact_id"],
        ["Location Text"],
    ]
    df = spark.createDataFrame([(h,) for h in headers], "h array<string>")
    names = F.transform("h", normalize_header_name)
    got = [tuple(r) for r in df.select(routed_table(names), routed_table(names, strict=True)).collect()]
    assert got == [("chat_messages", None), ("chat_messages", "chat_messages"), ("locations", "locations")]
