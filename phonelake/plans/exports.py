"""Sinks for review: cleaned CSV per loaded file, and JSON Lines of any listing.

After a table step is committed, each loaded file's stored rows (without the generated row id,
with resolved contact_id and location_id) are written back as CSV in ``line_no`` order, one
folder per file named ``<base>_cleaned_<stamp>``. Times are written as
``yyyy-MM-dd HH:mm:ss``, NULL as an empty cell, quotes are doubled and nothing is trimmed.
Each export is recorded in the store's log, so a restarted load exports a file once.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from phonelake.functions.display import iso_text
from phonelake.plans.store import Store, batch_schema
from phonelake.schemas import PRIMARY_KEY, REPORT, STORED
from phonelake.session import ship_library
from phonelake.sources.blocks import row_ends
from phonelake.sources.manifest import file_name

CSV_WRITE_OPTIONS = {
    "header": "true",
    "escape": '"',
    "quote": '"',
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss",
}


def base_name(path_col) -> F.Column:
    """File name without its last extension, as the export names its output."""
    name = file_name(path_col)
    return F.when(name.contains("."), F.regexp_extract(name, r"^(.*)\.[^.]*$", 1)).otherwise(name)


def export_columns(table: str) -> list[str]:
    return [f.name for f in STORED[table].fields if f.name != PRIMARY_KEY[table]]


def write_cleaned_csv(rows: DataFrame, files: DataFrame, table: str, folder: str, stamp: str) -> None:
    """Write stored rows (with provenance) of one table as one CSV per source file.

    ``files`` lists all files to write; those without rows get a CSV that holds just the header. Rows may say
    in a column ``__part`` which part of the store they are read from (:func:`with_part`): a source file that
    lies in one part is written by the task that reads it, and only the rows of the others are shuffled.
    """
    columns = export_columns(table)
    if len(columns) == 1:  # a line must not be empty, or the writer leaves it out
        rows = rows.withColumn(columns[0], F.coalesce(columns[0], F.lit("")))
    # Names join after the shuffle, so that it does not move a copy of the file's name with every row.
    named = files.select("file_id", F.concat(base_name(F.col("path")), F.lit("_cleaned_"), F.lit(stamp)).alias("cleaned_file"))
    wanted = rows.select("file_id", "line_no", *columns)
    if "__part" in rows.columns:
        cut = F.broadcast(rows.groupBy("file_id").agg(F.min("__part").alias("a"), F.max("__part").alias("b")).where("a != b").select("file_id"))
        apart = wanted.join(cut, "file_id", "left_semi").repartition("file_id")
        gathered = wanted.join(cut, "file_id", "left_anti").unionByName(apart).join(named, "file_id")
    else:
        gathered = wanted.repartition("file_id").join(named, "file_id")
    (
        gathered.sortWithinPartitions("cleaned_file", "file_id", "line_no")
        .select("cleaned_file", "file_id", *columns)
        .write.mode("append")
        .partitionBy("cleaned_file", "file_id")
        .options(**CSV_WRITE_OPTIONS)
        .csv(folder)
    )
    empty = files.join(rows.select("file_id"), "file_id", "left_anti").select(
        F.lit(",".join(export_columns(table))).alias("value"),
        F.concat(base_name(F.col("path")), F.lit("_cleaned_"), F.lit(stamp)).alias("cleaned_file"),
        "file_id",
    )
    empty.write.mode("append").partitionBy("cleaned_file", "file_id").text(folder)


def with_part(stored: DataFrame) -> DataFrame:
    """Stored rows with ``__part``, the piece of a Parquet file that one task reads."""
    return stored.select("*", F.concat_ws(":", "_metadata.file_path", "_metadata.file_block_start").alias("__part"))


def step_rows(store: Store, rec: dict, table: str) -> DataFrame:
    """Rows stored from the files that a load step reported, those that a stream stored before it included."""
    rows = with_part(store.spark.read.schema(batch_schema(table)).parquet(*rec["outputs"][table]))
    if table in ("contacts", "locations"):
        return rows.where(F.col("origin") == table)
    if not store.batches(table, "stream:"):
        return rows
    files = store.spark.read.schema(REPORT).parquet(*rec["outputs"]["_report"]).select("file_id")
    return rows.unionByName(with_part(store.provenance(table, "stream:")).join(files, "file_id", "left_semi"))


def export_committed(store: Store, folder: str, stamp: str | None = None) -> None:
    """Export every committed table step not yet exported, then record it."""
    stamp = stamp or _dt.datetime.now().strftime("%Y%m%d_%H%M%S")
    spark = store.spark
    done = {s.split(":", 2)[2] for s in store.steps() if s.startswith("export:")}
    for rec in list(store.log()):
        if not rec["step"].startswith("load:") or str(rec["seq"]) in done:
            continue
        table = rec["step"].split(":", 1)[1]
        paths = rec["outputs"].get(table, [])
        reports = rec["outputs"].get("_report", [])
        if not paths:
            continue
        rows = step_rows(store, rec, table)
        files = spark.read.parquet(*reports).select("file_id", "path")
        write_cleaned_csv(rows, files, table, folder, stamp)
        w = store.begin(f"export:{table}:{rec['seq']}")
        w.commit()


def exported_counts(spark: SparkSession, folder: str) -> DataFrame:
    """file_id, rows_written for every file exported to ``folder``, counted in the CSV files themselves.

    Line breaks outside quotes are counted.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [len(row_ends(content.as_py(), False)) - 1 for content in batch.column(1)]  # without the header
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, pa.int64())], ["file_id", "rows"])

    ship_library(spark)
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
    named = files.where("length > 0").select(F.regexp_extract("path", "file_id=([0-9]+)", 1).cast("long").alias("file_id"), "content")
    return named.mapInArrow(count, "file_id long, rows long").groupBy("file_id").agg(F.sum("rows").alias("rows_written"))


def to_json_lines(df: DataFrame) -> DataFrame:
    """One JSON object per row with every column as a key, NULL written as null.

    Timestamps become 'yyyy-MM-dd HH:mm:ss' text.
    """
    cols = [
        iso_text(F.col(f.name)).alias(f.name)
        if isinstance(f.dataType, (T.TimestampNTZType, T.TimestampType))
        else F.col(f.name)
        for f in df.schema.fields
    ]
    return df.select(F.to_json(F.struct(*cols), {"ignoreNullFields": "false"}).alias("json"))


def write_json_lines(df: DataFrame, folder: str) -> None:
    """Write :func:`to_json_lines` output as a JSON Lines folder."""
    to_json_lines(df).write.mode("errorifexists").text(folder)
