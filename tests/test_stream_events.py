"""Bursts and unanswered SMS from streams that stop and go on. All rows are made up."""

import datetime as dt
import os

from phonelake.schemas import row_table_schema
from phonelake.streaming.bursts import late_messages, start_message_bursts
from tests.landing_builder import CHAT_HEADER, at, build_landing


def land(rows, folder, n):
    """Add a file to a watched folder, dated after those before it."""
    target = f"{folder}/n={n}"
    rows.coalesce(1).write.parquet(target)
    for name in os.listdir(target):
        os.utime(f"{target}/{name}", (1_700_000_000 + n, 1_700_000_000 + n))


def talk(count, hour, step=1, day=10):
    return [("A", f"Jan {day}, {hour}:{k * step:02d} AM", "Ann", f"text {k}") for k in range(count)]


def test_bursts_are_reported_once_and_late_messages_set_aside(spark, scratch):
    files = [
        (1, "l/b/one/a.csv", talk(20, 3) + talk(20, 3)[:5] + talk(19, 6)),
        (2, "l/b/one/b.csv", [("A", "Jan 10, 3:29 AM", "Bo", "ten minutes later"), ("A", "Jan 10, 3:40 AM", "Bo", "eleven")]),
        (3, "l/b/two/c.csv", talk(25, 3) + [("A", "soon", "Cy", "no time"), ("A", "Jan 1, 3:00 AM", "Cy", "late"), ("A", "Jan 1, 3:00 AM", "Cy", "late")]),
        (4, "l/b/two/d.csv", talk(30, 2, day=17)),
        (5, "l/b/two/e.csv", [("A", "soon", "Cy", "only a mark")]),
    ]
    received = {1: at(10, 12), 2: at(10, 13), 3: at(11), 4: at(17, 3), 5: at(17, 4)}
    landing = build_landing(spark, [(k, path, CHAT_HEADER, received[k], "chat_rows", cells) for k, path, cells in files])
    rows, schema = landing.raw("chat_rows"), row_table_schema("chat_rows")
    watched, out = f"{scratch}/watched", f"{scratch}/out"

    def run():
        stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(watched)
        for query in start_message_bursts(stream, landing.files, out, f"{scratch}/ckpt"):
            query.awaitTermination()
        return sorted(tuple(r) for r in spark.read.parquet(f"{out}/bursts").collect())

    for k in (1, 2, 3, 4):
        land(rows.where(f"file_id = {k}"), watched, k)
    first = run()
    assert first == []
    land(rows.where("file_id = 5"), watched, 5)
    start = dt.datetime(2024, 1, 10, 3)
    assert run() == [("one", start, start + dt.timedelta(minutes=29), 21), ("two", start, start + dt.timedelta(minutes=24), 25)]
    assert [(r.file_id, r.text) for r in late_messages(spark, out).collect()] == [(3, "late")]


def state_parts_of(checkpoint):
    return {part for root, parts, _ in os.walk(checkpoint) if os.path.basename(os.path.dirname(root)) == "state" for part in parts if part.isdigit()}


def test_bursts_keep_their_state_in_as_many_parts_as_asked(spark, scratch):
    landing = build_landing(spark, [(1, "l/b/one/a.csv", CHAT_HEADER, at(10, 12), "chat_rows", talk(20, 3))])
    land(landing.raw("chat_rows"), f"{scratch}/watched", 1)
    stream = spark.readStream.schema(row_table_schema("chat_rows")).parquet(f"{scratch}/watched")
    for query in start_message_bursts(stream, landing.files, f"{scratch}/out", f"{scratch}/ckpt", state_parts=3):
        query.awaitTermination()
    assert state_parts_of(f"{scratch}/ckpt") == {"0", "1", "2"}
