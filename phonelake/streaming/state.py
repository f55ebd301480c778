"""Starting streams whose state fits their data."""

from __future__ import annotations

import threading

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

_PARTITIONS = "spark.sql.shuffle.partitions"
_LOCK = threading.Lock()


def start_query(spark: SparkSession, writer: DataStreamWriter, state_parts: int | None = None) -> StreamingQuery:
    """Start a query that keeps its state in ``state_parts`` parts, by default one per shuffle partition.

    Every micro-batch writes files for every part, even for those in which nothing changed, so many
    small parts cost far more time than the rows do. The first run of a checkpoint settles the number for good.
    """
    if state_parts is None:
        return writer.start()
    with _LOCK:  # a query copies the session's settings when it starts
        before = spark.conf.get(_PARTITIONS)
        spark.conf.set(_PARTITIONS, str(state_parts))
        try:
            return writer.start()
        finally:
            spark.conf.set(_PARTITIONS, before)
