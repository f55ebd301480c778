"""The store: seven Parquet tables plus a load report, made visible by an append-only commit log.

Layout under the store root::

    <table>/<batch>/part-*.parquet     one folder per staged batch of rows
    _log/<seq>.json                    one commit record per finished load step

A load step stages new batches of several tables and then writes one commit record naming
them. Readers only read batches named by a commit record, so a step stopped half way leaves
nothing visible, and a restarted load simply repeats that step. Batches also keep the rows'
provenance (file_id, line_id, line_no) next to the stored columns; :meth:`Store.table`
returns exactly the stored schema and :meth:`Store.provenance` the rows with their origin.

Several loads may append to one store at once. Each takes the next place in the log by creating its record,
which only one writer can do; whoever finds that another has filled the same table since does that
step again from the new state, so ids stay unique and without gaps.

A step may also replace tables: its batches then stand for all earlier ones of those tables. The
replaced files stay on disk for whoever owns the store to remove (:meth:`Store.replaced`).
"""

from __future__ import annotations

import json
import threading
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from phonelake.schemas import MERGED_CONTACTS, PRIMARY_KEY, QUARANTINE, REPORT, STORED
from phonelake.session import create_once

_LOG_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("step", T.StringType()),
        T.StructField("outputs", T.StringType()),
    ]
)

# Provenance kept beside the stored columns of every batch.
PROVENANCE = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("line_id", T.LongType()),
        T.StructField("line_no", T.LongType()),
    ]
)

_EXTRA = {
    "contacts": [T.StructField("origin", T.StringType())],
    "locations": [T.StructField("origin", T.StringType())],
}


# Lines a streaming load has seen: hashes of their cleaned cells, bucketed by file.
LINE_INDEX = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("line_id", T.LongType()),
        T.StructField("h1", T.LongType()),
        T.StructField("h2", T.LongType()),
        T.StructField("batch", T.StringType()),
        T.StructField("bucket", T.IntegerType()),
    ]
)


# The search index: spans of ids by piece of text, rows per piece, and the last id indexed of each table.
SEARCH_INDEX = {
    "_search_pieces": "source_table string, piece string, first_id long, last_id long, rows long",
    "_search_counts": "source_table string, piece string, rows long",
    "_search_extent": "source_table string, last_id long",
}


def batch_schema(table: str) -> T.StructType:
    if table in SEARCH_INDEX:
        return T.StructType.fromDDL(SEARCH_INDEX[table])
    if table == "_chat_lines":
        return LINE_INDEX
    if table == "_report":
        return REPORT
    if table == "_quarantine":
        return QUARANTINE
    if table == "_merged_contacts":
        return MERGED_CONTACTS
    return T.StructType(STORED[table].fields + PROVENANCE.fields + _EXTRA.get(table, []))


class Store:
    """A folder of committed stored tables."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._log: list[dict] | None = None
        self._commit_lock = threading.Lock()

    # -- commit log -------------------------------------------------------------------------
    def log(self) -> list[dict]:
        log = self._log
        if log is None:
            try:
                rows = (
                    self.spark.read.schema(_LOG_SCHEMA)
                    .option("recursiveFileLookup", "true")
                    .json(f"{self.root}/_log")
                    .collect()
                )
            except AnalysisException:
                rows = []
            records = []
            for r in rows:
                body = json.loads(r.outputs)
                records.append(
                    {
                        "seq": r.seq,
                        "step": r.step,
                        "outputs": body["batches"],
                        "max_ids": body["max_ids"],
                        "replaces": body.get("replaces", []),
                    }
                )
            self._log = log = sorted(records, key=lambda r: r["seq"])
        return log

    def refresh(self) -> None:
        """Forget the log as read so far, to see what other writers have added."""
        self._log = None

    def batches(self, table: str, step: str = "") -> list[str]:
        """Batches of a table in force, of steps whose name begins with ``step``."""
        found: list[str] = []
        for rec in self.log():
            if table in rec["replaces"]:
                found = []
            if rec["step"].startswith(step):
                found += rec["outputs"].get(table, [])
        return found

    def replaced(self) -> list[str]:
        """Batch folders that a later step replaced; nothing reads them any more."""
        tables = {t for rec in self.log() for t in rec["replaces"]}
        written = {t: dict.fromkeys(p for rec in self.log() for p in rec["outputs"].get(t, [])) for t in sorted(tables)}
        return [p for t, paths in written.items() for p in paths if p not in self.batches(t)]

    def branch(self, root: str) -> "Store":
        """A new store that starts from this one's tables without copying them.

        Streams keep their place in the store they began with, so they do not go on in a branch.
        """
        other = Store(self.spark, root)
        tables = {t for rec in self.log() for t in rec["outputs"]} - {"_chat_lines"}
        outputs = {t: self.batches(t) for t in sorted(tables)}
        other._commit("branch", outputs, {t: self.max_id(t) for t in sorted(tables & set(STORED))})
        return other

    def steps(self) -> list[str]:
        return [rec["step"] for rec in self.log()]

    # -- reading ----------------------------------------------------------------------------
    def _read(self, table: str, step: str = "") -> DataFrame:
        schema = batch_schema(table)
        paths = self.batches(table, step)
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def table(self, table: str) -> DataFrame:
        """A stored table with exactly its stored columns."""
        return self._read(table).select(*[f.name for f in STORED[table].fields])

    def provenance(self, table: str, step: str = "") -> DataFrame:
        """A stored table with file_id, line_id, line_no (and origin for the dimensions).

        ``step`` keeps only rows stored by steps whose name begins with it.
        """
        return self._read(table, step)

    def merged_contacts(self) -> DataFrame:
        """What merged contacts hold beyond their stored row: every name, phone number and email."""
        return self._read("_merged_contacts")

    def internal(self, table: str) -> DataFrame:
        """A table that the store keeps for itself, such as a part of its search index."""
        return self._read(table)

    def report(self) -> DataFrame:
        return self._read("_report")

    def quarantine(self) -> DataFrame:
        return self._read("_quarantine")

    def line_index(self, buckets: list[int]) -> DataFrame:
        """Committed line-index rows of the given buckets (only those folders are read)."""
        committed = self.batches("_chat_lines")
        if not committed or not buckets:
            return self.spark.createDataFrame([], LINE_INDEX)
        index = self.spark.read.schema(LINE_INDEX).parquet(f"{self.root}/_chat_lines")
        return index.where(F.col("bucket").isin(*buckets) & F.col("batch").isin(*committed))

    def max_id(self, table: str) -> int:
        """Largest stored id of a table, from the commit records (no scan of the table)."""
        return max((int(rec["max_ids"].get(table, 0)) for rec in self.log()), default=0)

    # -- writing ----------------------------------------------------------------------------
    def begin(self, step: str, shared: bool = False) -> "StepWriter":
        """A writer for one step. A ``shared`` step starts from what all writers have stored so far."""
        w = StepWriter(self, step)
        if shared:
            with self._commit_lock:
                self.refresh()
                w.seen = len(self.log())
        return w

    def _commit(
        self, step: str, outputs: dict[str, list[str]], max_ids: dict[str, int], replaces: tuple[str, ...] = (), seen: int | None = None
    ) -> None:
        """Add a record to the log after those of other writers.

        ``seen`` is the length of the log that the step was worked out from. When a later record has
        filled a table that this step fills too, its ids would clash, so the step has to be done again.
        """
        with self._commit_lock:
            checked = len(self.log()) if seen is None else seen
            while True:
                for record in self.log()[checked:]:
                    shared = {t for t in outputs if t in STORED} & {*record["outputs"], *record["replaces"]}
                    if shared:
                        raise StoreConflict(f"{step}: {', '.join(sorted(shared))} changed meanwhile")
                checked = seq = len(self.log())
                body = {"batches": outputs, "max_ids": max_ids, "replaces": list(replaces)}
                record = {"seq": seq, "step": step, "outputs": json.dumps(body, sort_keys=True)}
                if create_once(self.spark, f"{self.root}/_log/{seq:09d}.json", json.dumps(record).encode()):
                    self._log = [*self.log(), {"seq": seq, "step": step, "outputs": outputs, "max_ids": max_ids, "replaces": list(replaces)}]
                    return
                self.refresh()


class StoreConflict(Exception):
    """Another load has changed a table of this step since the step began."""


class StepWriter:
    """Stages batches of one load step; nothing is visible before :meth:`commit`."""

    def __init__(self, store: Store, step: str):
        self.store = store
        self.step = step
        self.seen: int | None = None
        self.outputs: dict[str, list[str]] = {}
        self.max_ids: dict[str, int] = {}

    def stage_lines(self, df: DataFrame) -> None:
        """Append line-index rows (file_id, line_id, h1, h2, bucket) under a new batch id.

        The index is one folder partitioned by bucket; rows of a batch that is never committed
        stay in it but are ignored, since readers keep only committed batch ids. Rows are gathered by
        bucket first, or every task would write a small file for every bucket.
        """
        batch = uuid.uuid4().hex
        rows = df.select("file_id", "line_id", "h1", "h2", F.lit(batch).alias("batch"), "bucket")
        rows.hint("rebalance", F.col("bucket")).write.mode("append").partitionBy("bucket").parquet(f"{self.store.root}/_chat_lines")
        self.outputs.setdefault("_chat_lines", []).append(batch)

    def stage(self, table: str, df: DataFrame, max_id: int | None = None) -> DataFrame:
        """Write ``df`` as a new batch of ``table`` and return the written rows read back.

        ``max_id`` is the batch's largest id when the caller knows it; otherwise it is read
        from the written rows.
        """
        schema = batch_schema(table)
        path = f"{self.store.root}/{table}/{uuid.uuid4().hex}"
        df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields]).write.parquet(path)
        self.outputs.setdefault(table, []).append(path)
        written = self.store.spark.read.schema(schema).parquet(path)
        if table in PRIMARY_KEY:
            top = max_id if max_id is not None else written.agg(F.max(PRIMARY_KEY[table])).first()[0]
            if top is not None:
                self.max_ids[table] = max(int(top), self.max_ids.get(table, 0))
        return written

    def replace_rows(self, table: str, gone: DataFrame, instead: DataFrame | None = None) -> None:
        """Stage the table without the rows whose ids are in ``gone``, and with those of ``instead``.

        Only batches that hold such rows are written anew; the others stay part of the table. The
        table has to be among those that the commit replaces.
        """
        key, paths = PRIMARY_KEY[table], self.store.batches(table)
        gone = gone.select(F.col(key).alias("__gone"))
        named = self.store.provenance(table).select(key, F.regexp_extract(F.input_file_name(), "([0-9a-f]{32})/[^/]*$", 1).alias("batch"))
        found = named.join(gone, F.col(key) == F.col("__gone"), "left_semi").select("batch").distinct().collect()
        touched = {r["batch"] for r in found}
        changed = [p for p in paths if p.rsplit("/", 1)[-1] in touched]
        self.outputs.setdefault(table, []).extend(p for p in paths if p not in changed)
        if changed:
            rows = self.store.spark.read.schema(batch_schema(table)).parquet(*changed)
            rows = rows.join(gone, F.col(key) == F.col("__gone"), "left_anti")
            self.stage(table, rows if instead is None else rows.unionByName(instead), self.store.max_id(table))

    def commit(self, replaces: tuple[str, ...] = ()) -> None:
        """Make the staged batches visible; they stand alone for the tables in ``replaces``."""
        self.store._commit(self.step, self.outputs, self.max_ids, replaces, self.seen)
