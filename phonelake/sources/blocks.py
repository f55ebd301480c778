"""CSV files too large for one task, kept as blocks of bytes that end anywhere.

A line break ends a row only outside quotes, so a block cannot be read without knowing whether it
begins inside a quoted cell. A first pass counts quotes and line breaks per block; running sums of
these counts tell every block how it begins. Blocks are then cut into rows side by side, and only the pieces
of rows that cross a block's edge are brought together. Quotes may stand in quoted cells only, doubled, as
every CSV writer puts them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from phonelake.functions.cells import clean_cell
from phonelake.operators.running import running
from phonelake.session import new_folder, ship_library

_BLOCK = ["file_id", "block_no", "block_id"]
_CELL = re.compile(r'(?:^|,)(?:"([^"]*(?:""[^"]*)*)"([^,]*)|([^,]*))')
_ROWS_AT_ONCE = 10_000
#: Place of a last row that no line break ends, after all other rows of its block.
_AT_END = 1 << 40


def split_cells(row: bytes) -> list[str] | None:
    """The cells of one CSV row; None when it is not UTF-8."""
    try:
        text = row.decode()
    except UnicodeDecodeError:
        return None
    if '"' not in text:
        return text.split(",")
    return [m[3] if m[1] is None else m[1].replace('""', '"') + m[2] for m in _CELL.finditer(text)]


def row_ends(content: bytes, inside: bool) -> np.ndarray:
    """Positions of the line breaks that end a row."""
    data = np.frombuffer(content, np.uint8)
    quoted = (np.cumsum(data == 34) + inside) % 2
    return np.flatnonzero((data == 10) & (quoted == 0))


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        contents = [x.as_py() for x in batch.column(3)]
        counts = [[c.count(b'"') for c in contents], *([len(row_ends(c, inside)) for c in contents] for inside in (False, True))]
        yield pa.RecordBatch.from_arrays([*batch.columns[:3], *(pa.array(c, pa.int64()) for c in counts)], [*_BLOCK, "quotes", "ends_outside", "ends_inside"])


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Whole rows of a block with their cells, and its first and last piece as they are."""
    kinds = [pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.bool_(), pa.binary(), pa.list_(pa.string())]
    names = [*_BLOCK, "place", "row", "ended", "piece", "cells"]

    def table(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    for batch in batches:
        for file_id, block_no, block_id, inside, row, content in zip(*batch.columns):
            block = (file_id.as_py(), block_no.as_py(), block_id.as_py())
            first, data = row.as_py(), content.as_py()
            ends = row_ends(data, inside.as_py()).tolist()
            head = data[: ends[0]] if ends else data
            rows = [(*block, 0, first, bool(ends), head, None)] if ends or head else []
            if ends and ends[-1] + 1 < len(data):
                rows.append((*block, _AT_END, first + len(ends), False, data[ends[-1] + 1 :], None))
            place = 0
            for begin, end in zip(ends, ends[1:]):
                line = data[begin + 1 : end].removesuffix(b"\r")
                if line:
                    place += 1
                    rows.append((*block, place, None, True, None, split_cells(line)))
                if len(rows) >= _ROWS_AT_ONCE:
                    yield table(rows)
                    rows = []
            if rows:
                yield table(rows)


def _join_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows put together from their pieces; blank ones are left out."""
    for batch in batches:
        rows = []
        for file_id, row, ended, home, pieces in zip(*(c.to_pylist() for c in batch.columns)):
            line = b"".join(p["piece"] for p in pieces)
            line = (line.removeprefix(b"\xef\xbb\xbf") if row == 0 else line).removesuffix(b"\r")
            if line:
                rows.append((file_id, home["block_no"], home["block_id"], 0 if ended else _AT_END, split_cells(line)))
        columns = list(zip(*rows)) or [()] * 5
        kinds = [pa.int64()] * 4 + [pa.list_(pa.string())]
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], [*_BLOCK, "place", "cells"])


def load_blocks(blocks: DataFrame, target: str) -> DataFrame:
    """Write the rows of CSV files kept as blocks to ``target`` and return them.

    ``blocks`` has file_id, block_no, block_id and content; a file is its blocks in the order of the two numbers.
    Each data row has its file_id, its line_no from 1 and its cleaned ``cells`` in the header's order, with
    NULL for missing last ones; cells beyond the header stay. Blank lines and a byte-order mark are skipped. A file
    that is not UTF-8 gives no rows. Where blocks end never changes the result.
    """
    spark = blocks.sparkSession
    ship_library(spark)
    blocks = blocks.select(*_BLOCK, F.coalesce("content", F.lit(b"")).alias("content"))
    order = [F.col("block_no"), F.col("block_id")]
    counts = blocks.mapInArrow(_measure, "file_id long, block_no long, block_id long, quotes long, ends_outside long, ends_inside long")
    opened = running(counts, ["file_id"], order, "quotes_so_far", F.col("quotes")).select(
        *_BLOCK, ((F.col("quotes_so_far") - F.col("quotes")) % 2 == 1).alias("inside"), "ends_outside", "ends_inside"
    )
    ends = F.when(F.col("inside"), F.col("ends_inside")).otherwise(F.col("ends_outside"))
    begun = running(opened, ["file_id"], order, "rows_so_far", ends).select(*_BLOCK, "inside", (F.col("rows_so_far") - ends).alias("row"))

    folder = new_folder(spark, "csv-blocks")
    schema = "file_id long, block_no long, block_id long, place long, row long, ended boolean, piece binary, cells array<string>"
    blocks.join(begun, _BLOCK).select(*_BLOCK, "inside", "row", "content").mapInArrow(_cut, schema).write.parquet(f"{folder}/cut")
    cut = spark.read.schema(schema).parquet(f"{folder}/cut")
    crossing = cut.where("piece IS NOT NULL").groupBy("file_id", "row").agg(
        F.max("ended").alias("ended"),
        F.max(F.struct("block_no", "block_id")).alias("home"),
        F.sort_array(F.collect_list(F.struct("block_no", "block_id", "piece"))).alias("pieces"),
    )
    joined = crossing.mapInArrow(_join_pieces, "file_id long, block_no long, block_id long, place long, cells array<string>").checkpoint()
    rows = cut.where("piece IS NULL").select(*_BLOCK, "place", "cells").unionByName(joined)

    # The first row of a file is its header; its width is handed on to all later blocks.
    per_block = rows.groupBy(*_BLOCK).agg(
        F.count(F.lit(1)).alias("rows"), F.max((F.col("place") == 0).cast("long")).alias("crossing"), F.min_by(F.size("cells"), "place").alias("width")
    )
    numbered = running(per_block, ["file_id"], order, "upto", F.col("rows"))
    wide = running(numbered, ["file_id"], order, "header", F.when(F.col("upto") == F.col("rows"), F.col("width")), "last")
    before = F.col("upto") - F.col("rows")
    line = F.when(F.col("place") == 0, before).when(F.col("place") == _AT_END, F.col("upto") - 1).otherwise(before + F.col("crossing") + F.col("place") - 1)
    broken = rows.where("cells IS NULL").select("file_id").distinct()
    places = F.sequence(F.lit(0), F.greatest("header", F.size("cells")) - 1)
    data = (
        rows.join(wide.select(*_BLOCK, "upto", "rows", "crossing", "header"), _BLOCK)
        .join(broken, "file_id", "left_anti")
        .select("file_id", line.alias("line_no"), F.transform(places, lambda k: clean_cell(F.get("cells", k))).alias("cells"))
        .where("line_no > 0")
    )
    data.write.parquet(target)
    return spark.read.schema("file_id long, line_no long, cells array<string>").parquet(target)
