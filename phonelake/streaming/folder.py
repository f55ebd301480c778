"""Continuous loading of all tables as files land.

The manifest of arrived files is the stream; a file's rows land no later than its manifest entry.
Every micro-batch of files goes through the batch loader, which skips files that the store has
already, whichever stream or batch load stored them. A replayed micro-batch therefore adds only
what is missing, and streams with checkpoints of their own and batch loads can share one store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from phonelake.plans.ingest import LoadOptions, ingest
from phonelake.plans.store import Store
from phonelake.sources.landing import Landing


def start_folder_ingest(
    arrivals: DataFrame,
    rows: dict[str, DataFrame],
    store: Store,
    checkpoint: str,
    opts: LoadOptions = LoadOptions(),
    available_now: bool = True,
) -> StreamingQuery:
    """Load files as their manifest entries arrive; ``rows`` are the landing row tables by name."""

    def load(batch: DataFrame, epoch_id: int) -> None:
        files = batch.dropDuplicates(["file_id"]).checkpoint()
        if not files.isEmpty():
            ingest(Landing(files, rows), store, opts)

    writer = arrivals.writeStream.foreachBatch(load).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="5 minutes")
    return writer.start()
