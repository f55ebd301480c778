"""Small landing areas built in memory for tests. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

from phonelake.schemas import MANIFEST, ROW_TABLES, row_table_schema
from phonelake.sources.landing import Landing

_LINE = {"n": 0}


def build_landing(spark, files):
    """files: list of (file_id, path, header, received_at, row_table, rows as tuples of cells)."""
    manifest = []
    rows: dict[str, list] = {rt: [] for _, (rt, _) in ROW_TABLES.items()}
    for file_id, path, header, received, row_table, cells in files:
        manifest.append((file_id, path, header, 100, received))
        if row_table is None:
            continue
        width = len(row_table_schema(row_table).fields) - 3
        for i, c in enumerate(cells, start=1):
            _LINE["n"] += 1
            padded = tuple(c) + (None,) * (width - len(c))
            rows[row_table].append((file_id * 1000 + i, file_id, i, *padded))
    frames = {rt: spark.createDataFrame(r, row_table_schema(rt)) for rt, r in rows.items()}
    return Landing(spark.createDataFrame(manifest, MANIFEST), frames)


def at(day, hour=0):
    return dt.datetime(2024, 1, day, hour)


CHAT_HEADER = ["Messenger", "Time", "Sender", "Text"]

# The worked example: one chat file with a repeated row, the owner, a leap day and no sender.
EXAMPLE_CHATS = [
    ("AppA", "Jan 05, 03:07 PM", "Ann", "  hello  "),
    ("AppA", "Jan 05, 03:07 PM", "Ann", "hello"),
    ("AppA", "Jan 5, 3:09 PM", "You", "hi Ann"),
    ("AppB", "Jan 06, 09:00 AM", "Bo Li", "first"),
    ("AppB", "Jan 06, 09:00 AM", "Bo Li", "second"),
    ("AppB", "Feb 29, 01:00 AM", "Cy", "leap day"),
    ("AppB", "Jan 07, 12:00 AM", None, "no sender"),
]
