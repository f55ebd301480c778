"""Continuous chat loading and the views kept current from it.

The source is a stream of landing chat rows (``line_id, file_id, line_no, messenger, time,
sender, text``) delivered in file arrival order; a file's rows may span micro-batches and a
row may be delivered again later.

* :func:`start_chat_ingest` stores every micro-batch through the batch loader in one store
  commit named after the stream and the batch's epoch. A replayed epoch that was already committed is skipped
  and one that was not is redone from scratch, so every row is stored exactly once and ids
  continue exactly as a batch load of the same files would number them. Lines seen before
  (same ``line_id``) and rows repeating an earlier row of the same file are dropped first,
  found in a line index the loader keeps beside the table: file, line id and two independent
  64-bit hashes of the cleaned cells, in 64 buckets by file, so a batch reads only the buckets
  of its own files. Files that a batch load has stored whole are skipped, so streams and batch
  loads can share a store.
* :func:`start_inbox` keeps each sender's latest message in Spark's state store (an
  update-mode aggregation without a watermark, so late rows are still compared).
* :func:`start_daily_counts` keeps message counts per messenger and day in the state store,
  after a stateful removal of in-file repeats (by two hashes, so no texts are kept), and emits the changed counts every batch.

Both views write each batch's changed rows to ``<folder>/epoch=<n>`` (a replay overwrites
the same folder); :func:`inbox_result` and :func:`daily_counts_result` read the latest state.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from phonelake.functions.cells import clean_columns
from phonelake.functions.times import parse_export_time
from phonelake.operators.dedupe import cells_hash
from phonelake.operators.keys import with_consecutive_ids
from phonelake.plans.ingest import LoadOptions, load_facts, table_files
from phonelake.plans.store import Store
from phonelake.sources.landing import Landing
from phonelake.sources.manifest import classify_files
from phonelake.streaming.state import start_query

CELLS = ["messenger", "time", "sender", "text"]
ROW_COLUMNS = ["line_id", "file_id", "line_no", *CELLS]


def _chat_files(files: DataFrame) -> DataFrame:
    return table_files(classify_files(files), "chat_messages").select("file_id", "received_at")


class ChatBatchLoader:
    """foreachBatch function storing one micro-batch of chat rows, idempotently per epoch."""

    def __init__(self, files: DataFrame, store: Store, opts: LoadOptions = LoadOptions(), stream: str = ""):
        """``stream`` tells the epochs of several streams into one store apart."""
        self.stream = stream
        self.files = files
        self.store = store
        self.opts = opts

    def __call__(self, batch: DataFrame, epoch_id: int) -> None:
        step = f"stream:chat_messages:{self.stream}:{epoch_id}"
        if step in self.store.steps():
            return
        rows = batch.select(*ROW_COLUMNS).dropDuplicates(["line_id"])
        rows = rows.join(self.store.report().select("file_id"), "file_id", "left_anti")
        cleaned = clean_columns(rows.select(*ROW_COLUMNS, *[F.col(c).alias(f"__c_{c}") for c in CELLS]), [f"__c_{c}" for c in CELLS])
        hashed = cleaned.select(
            *ROW_COLUMNS,
            line_bucket(F.col("file_id")).alias("bucket"),
            _cells_hash("a").alias("h1"),
            _cells_hash("b").alias("h2"),
        ).checkpoint()
        # Copies of a line and repeats inside a file share the file, so only the index
        # buckets of the batch's files are read.
        buckets = [r[0] for r in hashed.select("bucket").distinct().collect()]
        seen = self.store.line_index(buckets)
        fresh = hashed.join(seen.select("line_id"), "line_id", "left_anti")
        prior = seen.select("file_id", F.col("h1").alias("__p1"), F.col("h2").alias("__p2"))
        repeat = (fresh["file_id"] == prior["file_id"]) & (fresh["h1"] == prior["__p1"]) & (fresh["h2"] == prior["__p2"])
        new_rows = fresh.join(prior, repeat, "left_anti").checkpoint()  # read once per key column and once for the rows
        w = self.store.begin(step)
        with ThreadPoolExecutor(max_workers=1) as pool:  # a batch is small, so its time is that of its many short jobs
            lines = pool.submit(w.stage_lines, fresh)
            if not new_rows.isEmpty():
                landing = Landing(self.files, {"chat_rows": new_rows.select(*ROW_COLUMNS)})
                todo = table_files(classify_files(self.files), "chat_messages")
                load_facts(w, self.store, todo, landing, self.opts, "chat_messages", report=False)
            lines.result()
        w.commit()


BUCKETS = 64


def line_bucket(file_id: Column) -> Column:
    """Index bucket of a file's lines."""
    return F.pmod(F.xxhash64(file_id), F.lit(BUCKETS)).cast("int")


def _cells_hash(salt: str) -> Column:
    return cells_hash([f"__c_{c}" for c in CELLS], salt)


def start_chat_ingest(
    rows: DataFrame,
    files: DataFrame,
    store: Store,
    checkpoint: str,
    opts: LoadOptions = LoadOptions(),
    available_now: bool = True,
) -> StreamingQuery:
    """Store a stream of chat rows; ``available_now`` processes what has landed, then stops."""
    writer = rows.writeStream.foreachBatch(ChatBatchLoader(files, store, opts, checkpoint)).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def _prepared(rows: DataFrame, files: DataFrame, year: int) -> DataFrame:
    """Rows of loaded chat files, cleaned and timed, joined with their file's arrival."""
    joined = rows.select(*ROW_COLUMNS).join(_chat_files(files), "file_id")
    cleaned = clean_columns(joined, CELLS)
    return cleaned.withColumn("time_dt", parse_export_time(F.col("time"), year, cleaned=True))


def _newest_first_key(ts: Column) -> Column:
    """A number that orders zone-less timestamps newest first, NULL after all others."""
    packed = (
        F.year(ts).cast("long") * 100000000
        + F.month(ts) * 1000000
        + F.dayofmonth(ts) * 10000
        + F.hour(ts) * 100
        + F.minute(ts)
    )
    return F.coalesce(-packed, F.lit(2**62).cast("long"))


def _write_epoch(folder: str):
    def write(batch: DataFrame, epoch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{folder}/epoch={epoch_id}")

    return write


def start_inbox(
    rows: DataFrame,
    files: DataFrame,
    folder: str,
    checkpoint: str,
    year: int = 1900,
    available_now: bool = True,
    state_parts: int | None = None,
) -> StreamingQuery:
    """Keep each sender's latest message (greatest time, earliest arrival on ties)."""
    timed = _prepared(rows, files, year)
    latest = timed.groupBy("sender").agg(
        F.min(
            F.struct(
                _newest_first_key(F.col("time_dt")).alias("k"),
                "received_at",
                "file_id",
                "line_no",
                "line_id",
                "text",
                "time_dt",
            )
        ).alias("latest")
    )
    writer = (
        latest.writeStream.outputMode("update")
        .foreachBatch(_write_epoch(folder))
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return start_query(rows.sparkSession, writer, state_parts)


def inbox_result(spark, folder: str) -> DataFrame:
    """rank, name, last_message, time from the kept inbox state."""
    state = spark.read.parquet(folder).groupBy("sender").agg(F.min("latest").alias("latest"))
    lines = state.select(
        F.col("sender").alias("name"),
        F.when(F.col("sender").isNotNull(), F.col("latest.text")).alias("last_message"),
        F.when(F.col("sender").isNotNull(), F.col("latest.time_dt")).alias("time"),
    )
    ranked = with_consecutive_ids(lines, [F.col("time").desc_nulls_last(), F.col("name").asc_nulls_first()], "rank")
    return ranked.select("rank", "name", "last_message", "time")


def start_daily_counts(
    rows: DataFrame,
    files: DataFrame,
    folder: str,
    checkpoint: str,
    year: int = 1900,
    available_now: bool = True,
    state_parts: int | None = None,
) -> StreamingQuery:
    """Count stored messages per messenger and day; emit the changed counts every batch."""
    timed = _prepared(rows, files, year)
    marked = timed.select("file_id", "messenger", "time_dt", *[cells_hash(CELLS, salt).alias(salt) for salt in ("a", "b")])
    kept = marked.dropDuplicates(["file_id", "a", "b"])
    counts = kept.groupBy("messenger", F.to_date("time_dt").alias("day")).agg(F.count(F.lit(1)).alias("messages"))
    writer = (
        counts.writeStream.outputMode("update")
        .foreachBatch(_write_epoch(folder))
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return start_query(rows.sparkSession, writer, state_parts)


def daily_counts_result(spark, folder: str) -> DataFrame:
    """messenger, day, messages: each key's count from the latest batch that changed it."""
    updates = spark.read.parquet(folder)
    last = updates.groupBy("messenger", "day").agg(F.max(F.struct("epoch", "messages")).alias("m"))
    return last.select("messenger", "day", F.col("m.messages").cast("long").alias("messages"))
