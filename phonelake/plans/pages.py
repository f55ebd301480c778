"""A ranked listing published as numbered pages, any of which opens without reading the others."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Pages per folder; a reader goes straight to the folder of its page.
PAGES_PER_FOLDER = 20_000


def publish_pages(items: DataFrame, root: str, page_size: int = 50) -> None:
    """Write ``items``, ranked from 1, under ``root`` with the ``page`` each is on.

    Rows lie in order of rank, so a page is one short stretch of one file, found by the file's statistics.
    """
    page = F.floor((F.col("rank") - 1) / page_size) + 1
    paged = items.withColumn("page", page.cast("long")).withColumn("folder", F.floor(F.col("page") / PAGES_PER_FOLDER))
    paged.repartitionByRange("rank").sortWithinPartitions("rank").write.partitionBy("folder").parquet(root)


def read_page(spark: SparkSession, root: str, page: int) -> DataFrame:
    """The rows of one published page."""
    return spark.read.parquet(f"{root}/folder={page // PAGES_PER_FOLDER}").where(F.col("page") == page).drop("page")


def timeline_pages(spark: SparkSession, root: str) -> DataFrame:
    """Per page of a published timeline its number of rows, and kind, id and time of its first and last row."""

    def end(pick, column: str, name: str) -> F.Column:
        return pick(column, "rank").alias(name)

    return spark.read.parquet(root).groupBy("page").agg(
        F.count(F.lit(1)).alias("items"),
        end(F.min_by, "kind", "first_kind"),
        end(F.min_by, "item_id", "first_id"),
        end(F.min_by, "time", "newest"),
        end(F.max_by, "kind", "last_kind"),
        end(F.max_by, "item_id", "last_id"),
        end(F.max_by, "time", "oldest"),
    )
