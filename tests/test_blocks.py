"""Running values over keys of any size, and CSV files read from blocks. All texts are made up."""

import csv
import io
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from phonelake.functions.cells import NULL_TOKENS
from phonelake.operators.running import running
from phonelake.sources.blocks import load_blocks


@pytest.mark.parametrize("how", ["sum", "last"])
def test_running_values_cross_partitions(spark, how):
    draw = random.Random(4)
    rows = [(draw.choice([None, "a", "b", "b", "b", "c"]), k, draw.choice([None, 1, 5, -2])) for k in range(900)]
    table = spark.createDataFrame(rows, "key string, at int, n int").repartition(7)
    expected, held = {}, defaultdict(lambda: 0 if how == "sum" else None)
    for key, at, n in rows:
        held[key] = held[key] + (n or 0) if how == "sum" else (held[key] if n is None else n)
        expected[at] = held[key]
    found = running(table, ["key"], [F.col("at")], "so_far", F.col("n"), how).collect()
    assert {r["at"]: r.so_far for r in found} == expected
    assert running(table.limit(0), ["key"], [F.col("at")], "so_far", F.col("n"), how).collect() == []


def clean(cell):
    return None if cell in NULL_TOKENS else cell.strip()


def as_csv(draw, rows, bom=False):
    end = draw.choice(["\n", "\r\n"])
    out = io.StringIO(newline="")
    writer = csv.writer(out, lineterminator=end, quoting=draw.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]))
    for row in rows:
        writer.writerow(row)
        out.write(end * draw.choice([0, 0, 0, 2]))
    text = out.getvalue()
    return (b"\xef\xbb\xbf" if bom else b"") + (text.removesuffix(end) if draw.random() < 0.5 else text).encode()


def test_rows_do_not_depend_on_where_blocks_end(spark, scratch):
    draw = random.Random(8)
    pieces = ["hi", 'say "yes"', "a,b", "line\nbreak", "\r\n", "é", "漢字", "", "NA", " x ", '"', 'App,"Jan 1",You,"a\nb"\r\n', "🙂" * 9]
    header = ["Messenger", "Time", "Sender", "Text"]
    blocks, expected = [], []
    for file_id in range(12):
        rows = [["App", "soon", *("".join(draw.choices(pieces, k=draw.randint(0, 4))) for _ in range(2))][: draw.choice([4, 4, 3])] for _ in range(draw.choice([0, 1, 40]))]
        data = as_csv(draw, [header, *rows], bom=file_id % 2 == 0)
        if file_id == 5:
            data += b"broken,\xff,x,y\n"
        else:
            expected += [(file_id, n, [clean(c) for c in row] + [None] * (4 - len(row))) for n, row in enumerate(rows, 1)]
        size = [1, 2, 7, 50, 10_000][file_id % 5]
        cuts = sorted({0, len(data), *draw.sample(range(len(data)), min(len(data), max(1, len(data) // size)))})
        blocks += [(100 * file_id + n, file_id, n, data[a:b]) for n, (a, b) in enumerate(zip(cuts, cuts[1:]))]
    blocks += [(10_000_000, 50, 1, b""), (10_000_001, 51, 1, b"\n\r\n")]
    draw.shuffle(blocks)
    table = spark.createDataFrame([(k + 1_000_000 * f, f, n, c) for k, f, n, c in blocks], "block_id long, file_id long, block_no long, content binary")
    found = load_blocks(table, f"{scratch}/rows").collect()
    assert sorted((r.file_id, r.line_no, r.cells) for r in found) == expected
