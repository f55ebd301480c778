"""The streaming chat loader, one micro-batch at a time, against a batch load of the same rows."""

from pathlib import Path

from pyspark.sql import functions as F

from phonelake.plans.ingest import ingest
from phonelake.plans.store import Store
from phonelake.schemas import row_table_schema
from phonelake.streaming.chats import ChatBatchLoader, start_daily_counts, start_inbox
from tests.landing_builder import CHAT_HEADER, EXAMPLE_CHATS, at, build_landing


def test_batches_equal_batch_load(spark, scratch):
    landing = build_landing(
        spark,
        [
            (1, "l/b/d/chats.csv", CHAT_HEADER, at(10), "chat_rows", EXAMPLE_CHATS),
            (2, "l/b/d/more.csv", CHAT_HEADER, at(11), "chat_rows", [("AppC", "Jan 9, 1:00 AM", "Dee", "new"), ("AppC", "Jan 9, 1:00 AM", "Ann", "again")]),
        ],
    )
    batch = Store(spark, f"{scratch}/batch")
    ingest(landing, batch, tables=("contacts", "chat_messages"))

    stream = Store(spark, f"{scratch}/stream")
    load = ChatBatchLoader(landing.files, stream)
    rows = landing.raw("chat_rows").orderBy("file_id", "line_no")
    schema = row_table_schema("chat_rows")
    all_rows = rows.collect()

    def frame(picked):
        return spark.createDataFrame(picked, schema)

    # File 1 split over two batches; the second also re-delivers a stored row and a row that
    # repeats a stored row of the same file.
    load(frame(all_rows[:2]), 0)
    load(frame(all_rows[2:7] + [all_rows[0]]), 1)
    load(frame(all_rows[2:7]), 1)  # a replayed epoch changes nothing
    w = stream.begin("stream:chat_messages:2")  # a batch stopped before its commit
    w.stage("chat_messages", stream.provenance("chat_messages").limit(1))
    load(frame([all_rows[1]] + all_rows[7:]), 2)

    def rows_of(store):
        return sorted(map(tuple, Store(spark, store.root).table("chat_messages").collect()), key=str)

    assert rows_of(stream) == rows_of(batch)
    assert Store(spark, stream.root).table("chat_messages").agg(F.max("message_id")).first()[0] == 8


def test_line_index_has_no_file_for_every_task_and_bucket(spark, scratch):
    lines = spark.range(4000, numPartitions=8).selectExpr("id AS file_id", "id AS line_id", "id AS h1", "id AS h2", "CAST(id % 64 AS int) AS bucket")
    store = Store(spark, f"{scratch}/store")
    w = store.begin("lines")
    w.stage_lines(lines)
    w.commit()
    assert store.line_index(list(range(64))).count() == 4000
    assert len(list(Path(scratch).rglob("bucket=*/*.parquet"))) <= 2 * 64


def test_views_keep_their_state_in_as_many_parts_as_asked(spark, scratch):
    landing = build_landing(spark, [(1, "l/b/d/chats.csv", CHAT_HEADER, at(10), "chat_rows", EXAMPLE_CHATS)])
    landing.raw("chat_rows").write.parquet(f"{scratch}/rows")
    partitions = spark.conf.get("spark.sql.shuffle.partitions")
    for name, start in (("inbox", start_inbox), ("counts", start_daily_counts)):
        rows = spark.readStream.schema(row_table_schema("chat_rows")).parquet(f"{scratch}/rows")
        start(rows, landing.files, f"{scratch}/{name}", f"{scratch}/{name}-ckpt", state_parts=3).awaitTermination()
        assert {p.name for p in Path(f"{scratch}/{name}-ckpt/state/0").iterdir() if p.name.isdigit()} == {"0", "1", "2"}
        assert spark.read.parquet(f"{scratch}/{name}").count() > 0
    assert spark.conf.get("spark.sql.shuffle.partitions") == partitions
