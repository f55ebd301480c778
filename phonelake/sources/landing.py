"""The landing area as DataFrames: a manifest of arrived files and one row table per layout.

Each row table holds every data row of the files of one export layout, every cell still text,
with ``line_id`` (id of one delivered row), ``file_id`` and ``line_no`` (1-based position in the
file). A row may be delivered twice with the same ``line_id``; such copies are identical and
count once, which :meth:`Landing.rows` takes care of.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from phonelake.schemas import MANIFEST, ROW_TABLES, row_table_schema


@dataclass
class Landing:
    """Manifest plus raw row tables, keyed by row-table name (``chat_rows`` and so on)."""

    files: DataFrame
    row_tables: dict[str, DataFrame] = field(default_factory=dict)

    def raw(self, row_table: str) -> DataFrame:
        """The row table as delivered, repeated deliveries included."""
        if row_table in self.row_tables:
            return self.row_tables[row_table]
        spark = self.files.sparkSession
        return spark.createDataFrame([], row_table_schema(row_table))

    def rows(self, row_table: str) -> DataFrame:
        """Each delivered row once: copies sharing a ``line_id`` are identical."""
        return self.raw(row_table).dropDuplicates(["line_id"])

    def restrict(self, files: DataFrame) -> "Landing":
        """The same landing limited to the given files (a DataFrame with ``file_id``)."""
        keep = files.select("file_id").distinct()
        return Landing(
            self.files.join(keep, "file_id", "left_semi"),
            {k: v.join(keep, "file_id", "left_semi") for k, v in self.row_tables.items()},
        )


def read_landing(spark: SparkSession, folder: str) -> Landing:
    """Read ``export_files`` and the seven row tables stored as Parquet under ``folder``."""
    files = spark.read.parquet(f"{folder}/export_files.parquet").select(*[f.name for f in MANIFEST.fields])
    rows = {}
    for _, (row_table, cols) in ROW_TABLES.items():
        df = spark.read.parquet(f"{folder}/{row_table}.parquet")
        present = set(df.columns)
        rows[row_table] = df.select(
            "line_id",
            "file_id",
            "line_no",
            *[(F.col(c) if c in present else F.lit(None).cast("string")).alias(c) for c in cols],
        )
    return Landing(files, rows)
