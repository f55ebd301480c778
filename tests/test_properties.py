"""Cleaning and time parsing agree with plain Python on generated cells."""

import calendar
import datetime as dt
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from phonelake.functions.cells import NULL_TOKENS, clean_cell
from phonelake.functions.numbers import parse_duration
from phonelake.functions.times import parse_export_time

WHITE = " \t\n\r\x0b\x0c\x1c\x1d\x1e\x1f\x85\xa0        　"
OTHER = "aZ09,:.-#/\\%_éß​﻿😀"
cell_text = st.text(alphabet=WHITE + OTHER, max_size=12)
cells = st.one_of(st.none(), st.sampled_from(NULL_TOKENS + (" NA ", "none", "-")), cell_text)

MONTHS = ["jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec"]
time_like = st.builds(
    lambda m, d, h, mi, ap, sep: f"{m}{sep}{d}, {h}:{mi}{sep}{ap}",
    st.sampled_from(MONTHS + ["Jan", "FEB", "Sept", "xyz"]),
    st.sampled_from(["1", "01", "5", "29", "30", "31", "0", "123"]),
    st.sampled_from(["1", "07", "12", "13", "0"]),
    st.sampled_from(["0", "07", "59", "60", "5"]),
    st.sampled_from(["AM", "pm", "Pm", "XM"]),
    st.sampled_from([" ", "  ", "\t", "　"]),
)


def py_clean(v):
    if v is None or v in NULL_TOKENS:
        return None
    return v.strip()


def py_time(v, year=1900):
    c = py_clean(v)
    if c is None:
        return None
    c = re.sub(r"\s+", " ", c)
    m = re.fullmatch(r"([A-Za-z]{3}) ([0-9]{1,2}), ([0-9]{1,2}):([0-9]{1,2}) ([AaPp][Mm])", c)
    if not m or m.group(1).lower() not in MONTHS:
        return None
    month = MONTHS.index(m.group(1).lower()) + 1
    day, hour, minute = int(m.group(2)), int(m.group(3)), int(m.group(4))
    if not 1 <= hour <= 12 or minute > 59 or not 1 <= day <= calendar.monthrange(year, month)[1]:
        return None
    return dt.datetime(year, month, day, hour % 12 + (12 if m.group(5).upper() == "PM" else 0), minute)


def py_duration(v):
    c = py_clean(v)
    digits = re.sub(r"[^0-9]", "", c or "", flags=re.ASCII)
    if not digits:
        return 0
    n = int(digits)
    return n if n <= 2**63 - 1 else None


@settings(max_examples=15, deadline=None)
@given(st.lists(st.one_of(cells, time_like), min_size=1, max_size=40))
def test_cleaning_parsing_agree_with_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = df.select(clean_cell("v"), parse_export_time(F.col("v")), parse_duration(clean_cell("v"))).collect()
    for v, (c, t, d) in zip(values, got):
        assert c == py_clean(v), repr(v)
        assert t == py_time(v), repr(v)
        assert d == py_duration(v), repr(v)
