"""Readers for export files on disk: CSV files and the first sheets of workbooks.

Both return one row per data row -- ``path``, ``line_no`` (1-based, in file order),
``header`` (the first row's cells) and ``cells`` (the row's cells as text, NULL where a cell
is missing) -- so files of any layout share one DataFrame. Nothing is inferred: every cell
stays text, so phone numbers keep their '+' and leading zeros. Each task decodes whole files of its own.
"""

from __future__ import annotations

import csv
import datetime as dt
import io
import re
import sys
import zipfile
from collections.abc import Iterator
from xml.etree import ElementTree

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from phonelake.session import new_folder, ship_library
from phonelake.sources.landing import Landing

# Header names whose landing column is spelled differently.
HEADER_NAME = {"duration_sec": "duration_(sec)"}

SCAN_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("header", T.ArrayType(T.StringType())),
        T.StructField("cells", T.ArrayType(T.StringType())),
    ]
)


def _csv_decoder(header_rows: bool):
    """Task body: the rows of whole CSV files, some thousand at a time."""

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        csv.field_size_limit(sys.maxsize)
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                text = io.StringIO(bytes(content).decode("utf-8-sig", "replace"), newline="")
                rows = ([c or None for c in row] for row in csv.reader(text) if row)
                header = next(rows, [])
                held = [(path, 0, header, header)] if header_rows and header else []
                for n, row in enumerate(rows, 1):
                    held.append((path, n, header, row + [None] * (len(header) - len(row))))
                    if len(held) == 10_000:
                        yield pd.DataFrame(held, columns=SCAN_SCHEMA.names)
                        held = []
                yield pd.DataFrame(held, columns=SCAN_SCHEMA.names)

    return decode


def scan_csv(spark: SparkSession, paths: list[str], header_rows: bool = False) -> DataFrame:
    """Read CSV files with a header row, however wide, every cell as text and empty ones as NULL.

    Blank lines are skipped. Short rows are filled up with NULL, and cells beyond the header stay. With
    ``header_rows`` each file's header also comes back as line 0, so a file without data rows still
    shows its header. Files too large for one task are read by :mod:`phonelake.sources.blocks`.
    """
    ship_library(spark)
    files = spark.read.format("binaryFile").load(paths).select("path", "content")
    return files.mapInPandas(_csv_decoder(header_rows), SCAN_SCHEMA)


_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main"}
_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}id"
_CELL_REF = re.compile(r"([A-Z]+)(\d+)")


def _column_index(ref: str) -> int:
    letters = _CELL_REF.match(ref).group(1)
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


class DateText(str):
    """Text of a date cell, ``yyyy-MM-dd HH:mm:ss``, told apart from typed text."""


# Built-in number formats that show a date or a time.
_DATE_FORMATS = frozenset([*range(14, 23), *range(27, 37), *range(45, 48), *range(50, 59)])


def _date_styles(styles: bytes) -> list[bool]:
    """For every cell style of a workbook whether its number format is a date."""
    root = ElementTree.fromstring(styles)
    custom = {}
    for f in root.iterfind("m:numFmts/m:numFmt", _NS):
        code = re.sub(r'"[^"]*"|\\.|\[[^\]]*\]', "", f.get("formatCode", ""))
        custom[int(f.get("numFmtId"))] = bool(re.search("[dmyhs]", code, re.IGNORECASE))
    ids = [int(xf.get("numFmtId", 0)) for xf in root.iterfind("m:cellXfs/m:xf", _NS)]
    return [custom.get(i, i in _DATE_FORMATS) for i in ids]


def _date_text(days: str, first_day: dt.datetime) -> str:
    try:
        return DateText(first_day + dt.timedelta(seconds=round(float(days) * 86400)))
    except (ValueError, OverflowError):
        return days


def _number_text(v: str) -> str:
    """Numbers as a spreadsheet shows them: whole numbers without a decimal part."""
    try:
        f = float(v)
    except ValueError:
        return v
    if f.is_integer() and abs(f) < 2**53:
        return str(int(f))
    return repr(f)


def read_first_sheet(content: bytes) -> list[list[str | None]]:
    """Rows of the workbook's first sheet (in workbook order) as lists of cell texts."""
    with zipfile.ZipFile(io.BytesIO(content)) as z:
        names = set(z.namelist())
        shared: list[str] = []
        if "xl/sharedStrings.xml" in names:
            root = ElementTree.fromstring(z.read("xl/sharedStrings.xml"))
            for si in root.findall("m:si", _NS):
                shared.append("".join(t.text or "" for t in si.iter(f"{{{_NS['m']}}}t")))
        is_date = _date_styles(z.read("xl/styles.xml")) if "xl/styles.xml" in names else []
        workbook = ElementTree.fromstring(z.read("xl/workbook.xml"))
        settings = workbook.find("m:workbookPr", _NS)
        late = settings is not None and settings.get("date1904") in ("1", "true")
        first_day = dt.datetime(1904, 1, 1) if late else dt.datetime(1899, 12, 30)
        first = workbook.find("m:sheets/m:sheet", _NS)
        target = "xl/worksheets/sheet1.xml"
        if first is not None and "xl/_rels/workbook.xml.rels" in names:
            rels = ElementTree.fromstring(z.read("xl/_rels/workbook.xml.rels"))
            rid = first.get(_REL)
            for rel in rels:
                if rel.get("Id") == rid:
                    t = rel.get("Target").lstrip("/")
                    target = t if t.startswith("xl/") else f"xl/{t}"
        sheet = ElementTree.fromstring(z.read(target))
    rows: list[list[str | None]] = []
    for row in sheet.iter(f"{{{_NS['m']}}}row"):
        cells: dict[int, str | None] = {}
        for i, c in enumerate(row.findall("m:c", _NS)):
            ref = c.get("r")
            idx = _column_index(ref) if ref else i
            kind = c.get("t")
            v = c.find("m:v", _NS)
            if kind == "inlineStr":
                text = "".join(t.text or "" for t in c.iter(f"{{{_NS['m']}}}t"))
            elif v is None or v.text is None:
                text = None
            elif kind == "s":
                text = shared[int(v.text)]
            elif kind in ("str", "b", "e"):
                text = v.text
            elif int(c.get("s", 0)) < len(is_date) and is_date[int(c.get("s", 0))]:
                text = _date_text(v.text, first_day)
            else:
                text = _number_text(v.text)
            cells[idx] = text
        width = max(cells) + 1 if cells else 0
        rows.append([cells.get(i) for i in range(width)])
    return rows


def header_cells(row: list[str | None]) -> list[str]:
    """A header row's cells, blank ones as '' so that later columns keep their place."""
    cells = [h or "" for h in row]
    while cells and not cells[-1]:
        cells.pop()
    return cells


def _decoder(header_rows: bool):
    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield _decode_batch(batch, header_rows)

    return decode


def _decode_batch(batch: pd.DataFrame, header_rows: bool) -> pd.DataFrame:
    out = []
    for path, content in zip(batch["path"], batch["content"]):
        sheet = read_first_sheet(bytes(content))
        if not sheet:
            continue
        header = header_cells(sheet[0])
        if header_rows:
            out.append((path, 0, header, header))
        for n, row in enumerate(sheet[1:], start=1):
            cells = (row + [None] * len(header))[: len(header)]
            if all(c is None for c in cells):
                continue
            out.append((path, n, header, cells))
    return pd.DataFrame(out, columns=["path", "line_no", "header", "cells"])


def scan_xlsx(spark: SparkSession, paths: list[str], header_rows: bool = False) -> DataFrame:
    """Read the first sheet of each workbook, first row as header, every cell as text."""
    ship_library(spark)
    files = spark.read.format("binaryFile").load(paths).select("path", "content")
    return files.mapInPandas(_decoder(header_rows), SCAN_SCHEMA)


def folder_contents(spark: SparkSession, folder: str) -> DataFrame:
    """Every file under ``folder`` as (file_id, path, received_at, content), none left out.

    Numbers follow the modification time and then the path. Spark's readers pass over empty files
    and over names starting with '_' or '.': the first need no reading, and the others are read
    from copies under the shared folder. Only the listing itself is held by the driver.
    """
    hadoop, settings = spark.sparkContext._jvm.org.apache.hadoop.fs, spark.sparkContext._jsc.hadoopConfiguration()
    root = hadoop.Path(folder)
    store = root.getFileSystem(settings)
    top = store.makeQualified(root).toString().rstrip("/")
    found, listing = [], store.listFiles(root, True)
    while listing.hasNext():
        status = listing.next()
        found.append((status.getModificationTime(), status.getPath().toString(), status.getLen()))
    copies = new_folder(spark, "hidden-files")
    rows, hidden = [], False
    for file_id, (modified, path, length) in enumerate(sorted(found), 1):
        source = path
        if length and re.search(r"/[_.]|\._COPYING_(/|$)", path[len(top) :]):
            target = hadoop.Path(f"{copies}/{file_id}")
            shared = target.getFileSystem(settings)
            hadoop.FileUtil.copy(store, hadoop.Path(path), shared, target, False, settings)
            source, hidden = shared.makeQualified(target).toString(), True
        rows.append((file_id, path, modified, length, source))
    files = spark.createDataFrame(rows, "file_id long, path string, modified long, length long, source string")
    files = files.withColumn("received_at", F.timestamp_millis("modified").cast("timestamp_ntz"))
    read = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    contents = read.load([folder, copies] if hidden else folder).select(F.col("path").alias("source"), "content")
    columns = ["file_id", "path", "received_at", "content"]
    filled = contents.join(F.broadcast(files.where("length > 0")), "source").select(columns)
    return filled.unionAll(files.where("length = 0").withColumn("content", F.lit(b"")).select(columns))


def landing_from_files(spark: SparkSession, folder: str) -> Landing:
    """A landing area from a folder of export files, ready for the load.

    Every file under ``folder`` gets a manifest row (file_id in order of modification time and
    path, size, header, modification time as arrival), hidden and empty ones too. Admitted CSV and
    XLSX files are read with every cell as text, however wide, and their rows placed in the row
    table of the layout their header routes to, columns matched by normalised header name.
    """
    from phonelake.sources.contents import read_contents  # that module builds on this one

    return read_contents(folder_contents(spark, folder))[0]
