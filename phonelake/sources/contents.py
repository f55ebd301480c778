"""Export files taken straight from their bytes, whatever their name, width or damage.

Spark's own file readers skip hidden and empty files and need to know a CSV's width. Here each
file is one row with its bytes, so every file shows up in the result: a broken one is marked
unreadable and the others go on. A file is parsed by one task.
"""

from __future__ import annotations

import csv
import io
import sys
import zipfile
from collections.abc import Iterator
from xml.etree import ElementTree

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from phonelake.functions.cells import clean_cell
from phonelake.functions.times import parse_export_time
from phonelake.operators.keys import with_consecutive_ids
from phonelake.schemas import ROUTING, ROW_TABLES, TIME_COLUMN
from phonelake.session import ship_library
from phonelake.sources.files import HEADER_NAME, DateText, header_cells, read_first_sheet
from phonelake.sources.landing import Landing
from phonelake.sources.manifest import classify_files, is_admitted

_LINES = "file_id long, line_no long, cells array<string>, dated array<boolean>, readable boolean"
_ROWS_AT_ONCE = 10_000


def parse_file(path: str, content: bytes) -> list[list[str | None]]:
    """Header and data rows of a CSV file or of a workbook's first sheet; blank rows are left out."""
    if path.lower().endswith(".xlsx"):
        rows = read_first_sheet(content) if content else []
        return [r for r in rows if any(c is not None for c in r)]
    csv.field_size_limit(sys.maxsize)
    return [r for r in csv.reader(io.StringIO(content.decode("utf-8-sig"), newline="")) if r]


def _parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    columns = ["file_id", "line_no", "cells", "dated", "readable"]
    for batch in batches:
        for key, path, content in zip(batch["file_id"], batch["path"], batch["content"]):
            try:
                rows = parse_file(path, bytes(content))
            except (UnicodeDecodeError, csv.Error, zipfile.BadZipFile, ElementTree.ParseError, KeyError, IndexError, ValueError, EOFError):
                yield pd.DataFrame([(key, 0, [], [], False)], columns=columns)
                continue
            header = header_cells(rows[0]) if rows else []
            lines = [(key, 0, header, [], True)]
            for n, row in enumerate(rows[1:], 1):
                lines.append((key, n, row, [isinstance(c, DateText) for c in row], True))
                if len(lines) == _ROWS_AT_ONCE:
                    yield pd.DataFrame(lines, columns=columns)
                    lines = []
            yield pd.DataFrame(lines, columns=columns)


def read_contents(files: DataFrame) -> tuple[Landing, DataFrame]:
    """A landing area from files given as (file_id, path, received_at, content), and their lines.

    The lines have ``file_id``, ``line_no`` (0 for the one row that stands for the file itself),
    ``status`` (refused, unreadable, unrouted or loaded), ``target_table``, ``time_dt`` and the
    cleaned ``cells`` under the table's signature names. Only loaded files have more lines than
    line 0. Dates of workbooks keep their own year; they reach the stored tables too.
    """
    ship_library(files.sparkSession)
    admitted = files.where(is_admitted(F.col("path"))).select("file_id", "path", "content")
    lines = admitted.mapInPandas(_parse, _LINES).checkpoint()
    heads = lines.where("line_no = 0").select("file_id", F.col("cells").alias("header"), "readable")
    manifest = files.join(heads, "file_id", "left").select(
        "file_id",
        "path",
        F.coalesce("header", F.array().cast("array<string>")).alias("header"),
        F.coalesce(F.octet_length("content"), F.lit(0)).cast("long").alias("byte_size"),
        F.col("received_at").cast("timestamp_ntz").alias("received_at"),
        F.coalesce("readable", F.lit(True)).alias("readable"),
    ).checkpoint()
    status = classify_files(manifest).join(manifest.select("file_id", "readable"), "file_id").select(
        "file_id",
        "layout",
        F.when(~F.col("readable"), "unreadable").otherwise(F.col("status")).alias("status"),
        F.when(F.col("status") == "loaded", F.col("target_table")).alias("target_table"),
    )
    data = lines.where("line_no > 0").join(status.where("status = 'loaded'"), "file_id")
    data = with_consecutive_ids(data, [F.col("file_id").asc(), F.col("line_no").asc()], "line_id")

    def under(name: str, values: str = "cells") -> F.Column:
        """The value below a column name; NULL where the header or the row lacks it."""
        place = F.array_position("layout", F.lit(name)).cast("int")
        return F.when(place > 0, F.get(F.col(values), place - 1))

    tables, shown = {}, []
    for table, signature in ROUTING:
        row_table, columns = ROW_TABLES[table]
        own = data.where(F.col("target_table") == table)
        when = F.lit(None).cast("timestamp_ntz")
        date = when
        if table in TIME_COLUMN:
            text = under(TIME_COLUMN[table])
            date = F.when(under(TIME_COLUMN[table], "dated"), text.try_cast("timestamp_ntz"))
            when = F.coalesce(date, parse_export_time(text))
        cells = [under(HEADER_NAME.get(c, c)).alias(c) for c in columns]
        tables[row_table] = own.select("line_id", "file_id", "line_no", *cells, date.alias("date_cell"))
        shown.append(
            own.select("file_id", "line_no", "status", "target_table", when.alias("time_dt"), F.array(*[clean_cell(under(n)) for n in signature]).alias("cells"))
        )
    out = status.select(
        "file_id", F.lit(0).cast("long").alias("line_no"), "status", "target_table", F.lit(None).cast("timestamp_ntz").alias("time_dt"), F.lit(None).cast("array<string>").alias("cells")
    )
    for part in shown:
        out = out.unionByName(part)
    return Landing(manifest.drop("readable"), tables), out
