"""Export files loaded from their bytes: all contents here are made up for the tests."""

import datetime as dt
import io
import zipfile

from pyspark.sql import functions as F

from phonelake.plans.ingest import ingest
from phonelake.plans.store import Store
from phonelake.sources.contents import read_contents

_MAIN = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'


def workbook() -> bytes:
    """A chat export with a blank header cell, a value below it, and a date cell."""
    text = lambda ref, t: f'<c r="{ref}" t="inlineStr"><is><t>{t}</t></is></c>'
    head = "".join(text(r, t) for r, t in (("A1", "Messenger"), ("C1", "Time"), ("D1", "Sender"), ("E1", "Text")))
    row = text("A2", "Yappy") + text("B2", "aside") + '<c r="C2" s="1"><v>45546.5</v></c>' + text("D2", "Ana") + '<c r="E2"><v>12.0</v></c>'
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook {_MAIN}><sheets><sheet name="a"/></sheets></workbook>')
        z.writestr("xl/styles.xml", f'<styleSheet {_MAIN}><cellXfs><xf numFmtId="0"/><xf numFmtId="22"/></cellXfs></styleSheet>')
        z.writestr("xl/worksheets/sheet1.xml", f'<worksheet {_MAIN}><sheetData><row r="1">{head}</row><row r="2">{row}</row></sheetData></worksheet>')
    return out.getvalue()


WIDE = ",".join(f"Extra {k}" for k in range(70))
FILES = {
    "_wide.csv": f'{WIDE},Messenger,Time,Sender,Text\n{"x," * 70}Yappy,"Jan 05, 03:07 PM",Bo,"two\nlines ""quoted"""\n\n'.encode(),
    ".hidden.csv": "﻿Location Text\r\nHome\r\n".encode(),
    "book.xlsx": workbook(),
    "cut.xlsx": workbook()[:200],
    "latin.csv": "Location Text\ncafé\n".encode("latin-1"),
    "empty.csv": b"",
    "head.csv": b"Messenger,Time,Sender,Text\n",
    "other.csv": b"Foo,Bar\n1,2\n",
    "notes.txt": b"Location Text\nHome\n",
}


def test_no_file_column_row_or_date_is_lost(spark, scratch):
    moment = dt.datetime(2024, 3, 1)
    rows = [(k, f"inbox/a/b/{name}", moment, bytearray(data)) for k, (name, data) in enumerate(FILES.items())]
    landing, lines = read_contents(spark.createDataFrame(rows, "file_id long, path string, received_at timestamp_ntz, content binary"))
    found = {(list(FILES)[r.file_id], r.line_no): r for r in lines.collect()}
    assert {name: r.status for (name, n), r in found.items() if n == 0} == {
        "_wide.csv": "loaded",
        ".hidden.csv": "loaded",
        "book.xlsx": "loaded",
        "cut.xlsx": "unreadable",
        "latin.csv": "unreadable",
        "empty.csv": "unrouted",
        "head.csv": "loaded",
        "other.csv": "unrouted",
        "notes.txt": "refused",
    }
    assert {k: (r.cells, r.time_dt) for k, r in found.items() if k[1]} == {
        ("_wide.csv", 1): (["Yappy", "Jan 05, 03:07 PM", "Bo", 'two\nlines "quoted"'], dt.datetime(1900, 1, 5, 15, 7)),
        (".hidden.csv", 1): (["Home"], None),
        ("book.xlsx", 1): (["Yappy", "2024-09-11 12:00:00", "Ana", "12"], dt.datetime(2024, 9, 11, 12)),
    }

    store = Store(spark, f"{scratch}/store")
    report = ingest(landing, store, export_root=f"{scratch}/cleaned")
    assert report.count() == len(FILES)
    chats = {(r.sender, r.time_dt) for r in store.table("chat_messages").collect()}
    assert chats == {("Bo", dt.datetime(1900, 1, 5, 15, 7)), ("Ana", dt.datetime(2024, 9, 11, 12))}
    written = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(f"{scratch}/cleaned")
    texts = {r.name: bytes(r.content).decode() for r in written.select(F.regexp_extract("path", "cleaned_file=(.*)_cleaned", 1).alias("name"), "content").collect()}
    assert texts["head"] == "messenger,time,time_dt,sender,text,contact_id\n"
    assert texts["_wide"].startswith(texts["head"] + 'Yappy,"Jan 05, 03:07 PM",1900-01-05 15:07:00,Bo,"two\nlines ""quoted""",')
    assert set(texts) == {"_wide", ".hidden", "book", "head"} and written.count() == 4
