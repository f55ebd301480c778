"""Bursts of chat messages per device, each reported once while files stream in.

Messages reach the stream with their file, up to weeks after they were written. The watermark therefore follows the
arrival of files, not the messages: every file adds one mark at its own arrival time, and a burst ends
once a file has arrived that can no longer bring a message for it. Spark then forgets its messages.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from phonelake.functions.cells import clean_columns
from phonelake.functions.times import parse_export_time
from phonelake.plans.devices import device_of
from phonelake.plans.ingest import table_files
from phonelake.plans.quality import event_time
from phonelake.sources.manifest import classify_files
from phonelake.streaming.chats import CELLS, ROW_COLUMNS
from phonelake.streaming.clock import clock, instant
from phonelake.streaming.state import start_query

MIN_MESSAGES = 20


def _placed(rows: DataFrame, files: DataFrame) -> DataFrame:
    """Rows of loaded chat files with their device, their time in the real year and a hash pair of their cells."""
    known = table_files(classify_files(files), "chat_messages").select("file_id", "received_at", device_of(F.col("path")).alias("device"))
    cleaned = clean_columns(rows.select(*ROW_COLUMNS).join(known, "file_id"), CELLS)
    parts: list[Column] = [x for c in CELLS for x in (F.col(c), F.col(c).isNull())]
    parsed = cleaned.withColumn("time_dt", parse_export_time(F.col("time"), cleaned=True))
    return parsed.withColumn("event_time", event_time(F.col("time_dt"), F.col("received_at"))).withColumns(
        {name: F.xxhash64(F.lit(name), *parts) for name in ("h1", "h2")}
    )


def start_message_bursts(
    rows: DataFrame, files: DataFrame, folder: str, checkpoint: str, available_now: bool = True, state_parts: int | None = None
) -> list[StreamingQuery]:
    """Write bursts to ``folder``/bursts and messages that came over 7 days late to ``folder``/late.

    ``rows`` is a stream of chat rows in order of their files' arrival. A burst is at least MIN_MESSAGES messages of
    one device, each at most 10 minutes after the one before; rows repeated inside a file count once. It
    is written once a file has arrived more than 7 days and 10 minutes after its last message.
    """
    placed = _placed(rows, files)
    late = F.col("event_time") < F.col("received_at") - F.expr("INTERVAL 7 DAYS")
    none, zero = F.lit(None).cast("long"), F.lit(0).cast("long")
    message = F.when(~late, F.struct(instant(F.col("event_time")).alias("at"), none.alias("mark"), "h1", "h2"))
    mark = F.struct(instant(F.col("received_at")).alias("at"), F.col("file_id").alias("mark"), zero.alias("h1"), zero.alias("h2"))
    timed = placed.select("device", "file_id", F.explode(F.array_compact(F.array(message, mark))).alias("x")).select("device", "file_id", "x.*")
    once = timed.withWatermark("at", "7 days 1 millisecond").dropDuplicates(["file_id", "mark", "h1", "h2", "at"])
    runs = once.groupBy(F.session_window("at", "10 minutes").alias("run"), "device", "mark").agg(F.count(F.lit(1)).alias("messages"), F.max("at").alias("end_time"))
    bursts = runs.where(F.col("mark").isNull() & (F.col("messages") >= MIN_MESSAGES)).select(
        "device", clock(F.col("run.start")).alias("start_time"), clock(F.col("end_time")).alias("end_time"), "messages"
    )
    started = []
    for name, out in (("bursts", bursts), ("late", placed.where(late))):
        writer = out.writeStream.format("parquet").option("path", f"{folder}/{name}").option("checkpointLocation", f"{checkpoint}/{name}")
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
        started.append(start_query(rows.sparkSession, writer, state_parts))
    return started


def late_messages(spark: SparkSession, folder: str) -> DataFrame:
    """The messages set aside as late, rows repeated inside a file once."""
    return spark.read.parquet(f"{folder}/late").dropDuplicates(["file_id", "h1", "h2"]).drop("h1", "h2")
