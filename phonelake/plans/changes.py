"""What a newly sent list adds to, or drops from, the device's list before it."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from phonelake.functions.cells import clean_cell
from phonelake.plans.devices import device_of
from phonelake.schemas import ROW_TABLES
from phonelake.sources.landing import Landing
from phonelake.sources.manifest import classify_files

#: Tables whose files each hold a device's whole list, and what makes up an entry.
LISTS = {
    "contacts": ("name", "phone_number", "email_id"),
    "installedapps": ("application_name", "package_name"),
    "locations": ("location_text",),
}


def list_changes(landing: Landing) -> DataFrame:
    """file_id, target_table, previous_file_id, entry, change: entries that a file has more or less often.

    Each file counts its own entries up and those of the file before it down, so lists are compared by one
    aggregation and no join. Repeats count; a first file is compared with an empty list.
    """
    listed = classify_files(landing.files).where((F.col("status") == "loaded") & F.col("target_table").isin(*LISTS))
    turn = Window.partitionBy("device", "target_table").orderBy("received_at", "file_id")
    files = listed.select("file_id", "target_table", "received_at", device_of(F.col("path")).alias("device")).select(
        "file_id", "target_table", F.lag("file_id").over(turn).alias("before"), F.lead("file_id").over(turn).alias("after")
    )
    parts = []
    for table, columns in LISTS.items():
        rows = landing.rows(ROW_TABLES[table][0]).select("file_id", F.array(*[clean_cell(c) for c in columns]).alias("entry"))
        parts.append(rows.groupBy("file_id", "entry").agg(F.count(F.lit(1)).alias("n")).join(files.where(F.col("target_table") == table), "file_id"))
    counts = reduce(DataFrame.unionByName, parts)
    uses = F.array(
        F.struct(F.col("file_id"), F.col("before").alias("previous_file_id"), F.col("n").alias("change")),
        F.struct(F.col("after").alias("file_id"), F.col("file_id").alias("previous_file_id"), (-F.col("n")).alias("change")),
    )
    changes = counts.select("target_table", "entry", F.explode(uses).alias("use")).where("use.file_id IS NOT NULL").select("target_table", "entry", "use.*")
    return (
        changes.groupBy("file_id", "target_table", "previous_file_id", "entry")
        .agg(F.sum("change").alias("change"))
        .where("change != 0")
        .select("file_id", "target_table", "previous_file_id", "entry", "change")
    )
