"""Batch load of a landing area into the store.

A load walks the stored tables in a fixed order -- contacts, locations, installedapps,
keylogs, sms_messages, chat_messages, calls -- and for each one:

1. takes the rows of admitted files routed to that table, each ``line_id`` once, and cleans
   every cell (null tokens to NULL, surrounding white space stripped);
2. derives typed columns (times in a fixed year, call seconds, package ids);
3. removes repeats inside each file, keeping the lowest ``line_no`` (messages, calls and keylogs are
   compared by 128-bit hashes of their cells, so that no texts are shuffled for it);
4. for facts, resolves correspondents to contacts and places to locations, creating missing
   dimension rows with ids above the stored maximum in order of first appearance;
5. numbers the rows consecutively above the table's maximum in arrival order
   (``received_at``, ``file_id``, ``line_no``);
6. stages new dimension rows, the table's rows and a per-file report, then commits them in one
   log record, so a table step is either wholly visible or not at all.

Files whose step is already committed are skipped, so a stopped load is resumed by running it
again with the same inputs, and a later load of new files continues every id sequence and
reuses the contacts and locations stored before. Of files that a stream has begun to store, only
the rows it has not stored are added.
"""

from __future__ import annotations

import datetime as _dt
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from phonelake.functions.cells import clean_columns
from phonelake.functions.numbers import parse_duration, parse_package_id
from phonelake.functions.times import parse_export_time
from phonelake.operators.dedupe import cells_hash, first_of_repeats
from phonelake.operators.keys import numbered as numbered_rows
from phonelake.operators.resolve import resolve_keys
from phonelake.plans.store import StepWriter, Store, StoreConflict, batch_schema
from phonelake.schemas import LOAD_ORDER, PRIMARY_KEY, ROW_TABLES
from phonelake.sources.landing import Landing
from phonelake.sources.manifest import classify_files

# Total arrival order of rows across files.
ARRIVAL: list[str] = ["received_at", "file_id", "line_no", "line_id"]


@dataclass(frozen=True)
class LoadOptions:
    """as_of stands for the load time stamped on created contacts; year is given to times."""

    as_of: str = "2025-01-01 00:00:00"
    year: int = 1900


def arrival_order() -> list[Column]:
    return [F.col(c).asc() for c in ARRIVAL]


def table_files(files: DataFrame, table: str) -> DataFrame:
    """Classified files that load into ``table``."""
    return files.where((F.col("status") == "loaded") & (F.col("target_table") == table))


def delivered_rows(landing: Landing, files: DataFrame, table: str, each_line_once: bool = False) -> DataFrame:
    """Rows of the table's files as delivered, with the file's arrival data."""
    row_table = ROW_TABLES[table][0]
    meta = table_files(files, table).select("file_id", "received_at", "has_name", "has_email")
    source = landing.rows(row_table) if each_line_once else landing.raw(row_table)
    return source.join(F.broadcast(meta), "file_id")  # one row per file, so that the rows are not shuffled for it


def prepared_rows(landing: Landing, files: DataFrame, table: str, each_line_once: bool = True) -> DataFrame:
    """Rows of the table's files, cleaned, with the file's arrival data.

    With ``each_line_once=False`` repeated deliveries of a line stay in: the load removes them
    together with in-file repeats (copies are equal in every cell and in line_no), which
    spares a shuffle of whole rows by line_id.
    """
    return clean_columns(delivered_rows(landing, files, table, each_line_once), list(ROW_TABLES[table][1]))


def with_time(rows: DataFrame, column: str, source: str, opts: LoadOptions) -> DataFrame:
    """Add the parsed time of ``source``; rows from workbooks may bring a date of their own."""
    time = parse_export_time(F.col(source), opts.year, cleaned=True)
    return rows.withColumn(column, F.coalesce("date_cell", time) if "date_cell" in rows.columns else time)


def _report(files_t: DataFrame, rows: DataFrame, stored: DataFrame, rejected: DataFrame | None = None) -> DataFrame:
    """Per-file counts; rows_in counts distinct line_ids, shuffling only (file_id, line_id)."""
    rows_in = rows.select("file_id", "line_id").distinct().groupBy("file_id").agg(F.count(F.lit(1)).alias("rows_in"))
    rows_out = stored.groupBy("file_id").agg(F.count(F.lit(1)).alias("rows_out"))
    out = files_t.select("file_id", "path", "target_table", "status").join(rows_in, "file_id", "left").join(
        rows_out, "file_id", "left"
    )
    if rejected is not None:
        out = out.join(rejected.groupBy("file_id").agg(F.count(F.lit(1)).alias("rejected")), "file_id", "left")
    else:
        out = out.withColumn("rejected", F.lit(0).cast("long"))
    def z(c: str) -> Column:
        return F.coalesce(F.col(c), F.lit(0)).cast("long")

    return out.select(
        "file_id",
        "path",
        "target_table",
        "status",
        z("rows_in").alias("rows_in"),
        (z("rows_in") - z("rejected") - z("rows_out")).alias("duplicates"),
        z("rejected").alias("rejected"),
        z("rows_out").alias("rows_out"),
    )


def _as_of_columns(opts: LoadOptions) -> dict[str, Column]:
    stamp = _dt.datetime.fromisoformat(opts.as_of)
    return {
        "last_contacted": F.lit(stamp.strftime("%Y-%m-%d %H:%M:%S")),
        "last_contacted_dt": F.lit(stamp).cast("timestamp_ntz"),
    }


# -- dimension and plain tables ----------------------------------------------------------------
def load_contacts(w: StepWriter, store: Store, files: DataFrame, landing: Landing, opts: LoadOptions) -> None:
    rows = with_time(prepared_rows(landing, files, "contacts", each_line_once=False), "last_contacted_dt", "last_contacted", opts)
    kept = first_of_repeats(rows, ["name", "phone_number", "email_id", "last_contacted"]).checkpoint()
    rejected = w.stage("_quarantine", kept.where(F.col("name").isNull()))
    good = kept.where(F.col("name").isNotNull())
    numbered, last = numbered_rows(good, arrival_order(), "contact_id", store.max_id("contacts"))
    stored = w.stage("contacts", numbered.withColumn("origin", F.lit("contacts")), last)
    w.stage("_report", _report(table_files(files, "contacts"), rows, stored, rejected))


def load_locations(w: StepWriter, store: Store, files: DataFrame, landing: Landing, opts: LoadOptions) -> None:
    rows = prepared_rows(landing, files, "locations", each_line_once=False)
    kept = first_of_repeats(rows, ["location_text"])
    numbered, last = numbered_rows(kept, arrival_order(), "location_id", store.max_id("locations"))
    stored = w.stage("locations", numbered.withColumn("origin", F.lit("locations")), last)
    w.stage("_report", _report(table_files(files, "locations"), rows, stored))


def load_installed_apps(w: StepWriter, store: Store, files: DataFrame, landing: Landing, opts: LoadOptions) -> None:
    rows = with_time(prepared_rows(landing, files, "installedapps", each_line_once=False), "installed_date", "installed_date", opts)
    kept = first_of_repeats(rows, ["application_name", "package_name", "installed_date"])
    numbered, last = numbered_rows(kept, arrival_order(), "package_id", store.max_id("installedapps"))
    stored = w.stage("installedapps", numbered, last)
    w.stage("_report", _report(table_files(files, "installedapps"), rows, stored))


_HASHES = ["__h1", "__h2"]


def _hashed(rows: DataFrame, cells: list[str], *others: str) -> DataFrame:
    return rows.select(*others, *[cells_hash(cells, name).alias(name) for name in _HASHES])


def first_lines(rows: DataFrame, cells: list[str], keys: tuple[str, ...] = ()) -> DataFrame:
    """The lines that repeat no earlier one of their file: where they stand, hashes of ``cells``, and ``keys``."""
    return first_of_repeats(_hashed(rows, cells, "line_id", "file_id", "line_no", "received_at", *keys), _HASHES)


# Delivered cells that stored columns of another name are made from.
_SOURCES = ("duration_sec", "date_cell")


def stored_cells(landing: Landing, files: DataFrame, table: str, lines: DataFrame, opts: LoadOptions) -> DataFrame:
    """Numbered lines with their cells, cleaned and typed.

    Cells are shuffled as delivered. Dealing rows by ranges reads them twice, once to find the ranges, so what is
    worked out from the cells before the shuffle would be worked out twice, and for lines that are not stored.
    """
    delivered = delivered_rows(landing, files, table).drop("name", "email_id", "location")
    dealt = with_cells(lines, delivered, PRIMARY_KEY[table], table)
    rows = with_time(clean_columns(dealt, list(ROW_TABLES[table][1])), "time_dt", "time", opts)
    if table == "calls":
        rows = rows.withColumn("duration", parse_duration(F.col("duration_sec")))
    return rows.withColumn("package_id", parse_package_id(F.col("package_id"))) if table == "keylogs" else rows


def with_cells(lines: DataFrame, rows: DataFrame, id_col: str, table: str) -> DataFrame:
    """Numbered lines with the cells of ``rows`` that ``table`` stores, in arrival order.

    Lines and rows are dealt by arrival together, so the texts are shuffled once. A join would shuffle them
    by line, and sorting the result would do so again. Copies of a line are alike; one of them counts.
    """
    ids = [c for c in lines.columns if c not in ARRIVAL]
    cells = [c for c in rows.columns if c in {*batch_schema(table).names, *_SOURCES} and c not in lines.columns]
    texts = rows.select(*ARRIVAL, F.struct(*cells).alias("__cells"))
    dealt = texts.unionByName(lines, allowMissingColumns=True).repartitionByRange(*arrival_order())
    met = dealt.groupBy(*ARRIVAL).agg(F.first("__cells", ignorenulls=True).alias("__cells"), *[F.max(c).alias(c) for c in ids])
    return met.where(F.col(id_col).isNotNull()).sortWithinPartitions(*arrival_order()).select(*ARRIVAL, *ids, "__cells.*")


def load_keylogs(w: StepWriter, store: Store, files: DataFrame, landing: Landing, opts: LoadOptions) -> None:
    rows = prepared_rows(landing, files, "keylogs", each_line_once=False).withColumn("package_id", parse_package_id(F.col("package_id")))
    kept = first_lines(rows, ["application", "time", "text", "package_id"]).select(*ARRIVAL)
    numbered, last = numbered_rows(kept, arrival_order(), "keylog_id", store.max_id("keylogs"))
    stored = w.stage("keylogs", stored_cells(landing, files, "keylogs", numbered, opts), last)
    w.stage("_report", _report(table_files(files, "keylogs"), rows, stored))


# -- facts with contacts and locations ----------------------------------------------------------
def contact_key(table: str) -> tuple[Column, dict[str, Column]]:
    """Natural key a fact row resolves its contact by, and the details a new contact takes.

    Chats resolve the sender. SMS and calls resolve the Name column when the file's header has
    one (the new contact takes the row's from_to as phone and its email), else from_to itself
    (name, phone and email all from_to).
    """
    provenance = {"file_id": F.col("file_id"), "line_id": F.col("line_id"), "line_no": F.col("line_no")}
    if table == "chat_messages":
        s = F.col("sender")
        return s, {"phone_number": s, "email_id": s, **provenance}
    named = F.col("has_name")
    key = F.when(named, F.col("name")).otherwise(F.col("from_to"))
    email = F.when(named, F.col("email_id")).otherwise(F.col("from_to"))
    return key, {"phone_number": F.col("from_to"), "email_id": email, **provenance}


def resolve_contacts(
    w: StepWriter, store: Store, rows: DataFrame, table: str, opts: LoadOptions
) -> DataFrame:
    """Stage contacts created by ``rows`` (with a ``__key`` column); return key -> contact_id."""
    _, carry = contact_key(table)
    carry = {k: F.col(f"__c_{k}") for k in carry}
    keys, created, last = resolve_keys(
        rows,
        "__key",
        ARRIVAL,
        store.table("contacts").select("name", "contact_id"),
        "name",
        "contact_id",
        store.max_id("contacts"),
        carry,
    )
    new = created.select(
        "contact_id",
        F.col("__key").alias("name"),
        "phone_number",
        "email_id",
        *[v.alias(k) for k, v in _as_of_columns(opts).items()],
        "file_id",
        "line_id",
        "line_no",
        F.lit(table).alias("origin"),
    )
    staged = w.stage("contacts", new, last)
    matched = keys.where(~F.col("created")).select("__key", "contact_id")
    return matched.unionByName(staged.select(F.col("name").alias("__key"), "contact_id"))


def resolve_locations(w: StepWriter, store: Store, rows: DataFrame, table: str) -> DataFrame:
    """Stage locations created by ``rows``; return location text -> location_id."""
    carry = {"file_id": F.col("file_id"), "line_id": F.col("line_id"), "line_no": F.col("line_no")}
    keys, created, last = resolve_keys(
        rows,
        "location",
        ARRIVAL,
        store.table("locations"),
        "location_text",
        "location_id",
        store.max_id("locations"),
        carry,
    )
    new = created.select(
        "location_id", F.col("location").alias("location_text"), "file_id", "line_id", "line_no",
        F.lit(table).alias("origin"),
    )
    staged = w.stage("locations", new, last)
    matched = keys.where(~F.col("created")).select("location", "location_id")
    return matched.unionByName(staged.select(F.col("location_text").alias("location"), "location_id"))


def streamed_rows(store: Store, files: DataFrame, table: str) -> DataFrame | None:
    """Rows of the given files that streams have stored; None when no stream has filled the table."""
    if not store.batches(table, "stream:"):
        return None
    return store.provenance(table, "stream:").join(table_files(files, table).select("file_id"), "file_id", "left_semi")


def look_up(facts: DataFrame, ids: DataFrame, key: str) -> DataFrame:
    """Left join of facts with a key table. Rows without a key are spread over all tasks by their line."""
    spread = facts.withColumn("__spread", F.xxhash64(key, F.when(F.col(key).isNull(), F.col("line_id"))))
    keyed = ids.withColumn("__spread", F.xxhash64(key, F.lit(None).cast("long")))
    return spread.join(keyed, [key, "__spread"], "left").drop("__spread")


def load_facts(
    w: StepWriter, store: Store, files: DataFrame, landing: Landing, opts: LoadOptions, table: str, report: bool = True
) -> None:
    """SMS, chats or calls: parse, deduplicate in file, resolve keys, number and stage."""
    rows = prepared_rows(landing, files, table, each_line_once=False)
    key, carry = contact_key(table)
    rows = rows.withColumn("__key", key)
    for name, expr in carry.items():
        rows = rows.withColumn(f"__c_{name}", expr)
    if table == "chat_messages":
        dedupe_on = ["messenger", "time", "sender", "text", "__key"]
    elif table == "sms_messages":
        dedupe_on = ["sms_type", "time", "from_to", "text", "location", "__key"]
    else:
        rows = rows.withColumn("duration", parse_duration(F.col("duration_sec")))
        dedupe_on = ["call_type", "time", "from_to", "duration", "location", "__key"]
    # The key determines contact_id one to one (and location text location_id), so repeats
    # are found before resolution and only the kept rows are joined. New keys are found from
    # all rows (a repeat never appears before its first copy), reading only key columns.
    places = () if table == "chat_messages" else ("location",)
    kept = first_lines(rows, dedupe_on, ("__key", *places))
    streamed = streamed_rows(store, files, table) if report else None
    if streamed is not None:
        held = _hashed(streamed.withColumn("__key", key), dedupe_on, "file_id")
        kept = kept.join(held, ["file_id", *_HASHES], "left_anti")
    # Contacts and locations are resolved independently, so both run at once.
    with ThreadPoolExecutor(max_workers=2) as pool:
        contacts_done = pool.submit(resolve_contacts, w, store, rows, table, opts)
        locations_done = pool.submit(resolve_locations, w, store, rows, table) if places else None
        contact_ids = contacts_done.result()
        location_ids = locations_done.result() if locations_done is not None else None
    facts = look_up(kept.drop(*_HASHES), contact_ids, "__key")
    if location_ids is not None:
        facts = look_up(facts, location_ids, "location")
    numbered, last = numbered_rows(facts.drop("__key", *places), arrival_order(), PRIMARY_KEY[table], store.max_id(table))
    stored = w.stage(table, stored_cells(landing, files, table, numbered, opts), last)
    if report:
        if streamed is not None:
            stored = stored.select("file_id").unionByName(streamed.select("file_id"))
        w.stage("_report", _report(table_files(files, table), rows, stored))


# Tables whose load reads no dimension rows that another table of the same load creates.
INDEPENDENT = frozenset({"contacts", "locations", "installedapps", "keylogs"})

LOADERS = {
    "contacts": load_contacts,
    "locations": load_locations,
    "installedapps": load_installed_apps,
    "keylogs": load_keylogs,
    "sms_messages": lambda w, s, f, l, o: load_facts(w, s, f, l, o, "sms_messages"),
    "chat_messages": lambda w, s, f, l, o: load_facts(w, s, f, l, o, "chat_messages"),
    "calls": lambda w, s, f, l, o: load_facts(w, s, f, l, o, "calls"),
}


def pending_files(store: Store, files: DataFrame) -> DataFrame:
    """Classified files that no committed step has reported on yet."""
    return files.join(store.report().select("file_id"), "file_id", "left_anti")


def ingest(
    landing: Landing,
    store: Store,
    opts: LoadOptions = LoadOptions(),
    tables: tuple[str, ...] = LOAD_ORDER,
    export_root: str | None = None,
) -> DataFrame:
    """Load every pending file of the landing area into the store; return their report rows.

    Steps already committed are skipped, so calling this again after a stop resumes the load.
    ``tables`` limits the load to some tables (files of the others stay pending). With
    ``export_root`` set, each loaded file's stored rows are also written back out as CSV
    after its step is committed (see :mod:`phonelake.plans.exports`).
    """
    files = classify_files(landing.files).cache()
    # A step commits only its own table's files, so what is pending per table is known upfront.
    pending = pending_files(store, files).checkpoint()
    waiting = {r[0] for r in pending.where(F.col("status") == "loaded").select("target_table").distinct().collect()}

    def load(table: str) -> None:
        while True:
            w = store.begin(f"load:{table}", shared=True)
            LOADERS[table](w, store, table_files(pending, table), landing, opts)
            try:
                return w.commit()
            except StoreConflict:  # another load was first; what it stored counts now
                continue

    todo = [t for t in LOAD_ORDER if t in tables and t in waiting]
    # Tables that create no contacts or locations depend on nothing loaded in this run, so
    # their steps run side by side; the facts follow one by one, each seeing the dimension
    # rows the previous one created.
    independent = [t for t in todo if t in INDEPENDENT]
    with ThreadPoolExecutor(max_workers=max(1, len(independent))) as pool:
        list(pool.map(load, independent))
    for table in todo:
        if table not in INDEPENDENT:
            load(table)
    if set(tables) == set(LOAD_ORDER):
        others = pending_files(store, files).where(F.col("status") != "loaded")
        if not others.isEmpty():
            w = store.begin("report:unloaded")
            w.stage(
                "_report",
                others.select(
                    "file_id",
                    "path",
                    "target_table",
                    "status",
                    *[F.lit(0).cast("long").alias(c) for c in ("rows_in", "duplicates", "rejected", "rows_out")],
                ),
            )
            w.commit()
    if export_root is not None:
        from phonelake.plans.exports import export_committed

        export_committed(store, export_root)
    files.unpersist()
    return store.report().join(landing.files.select("file_id"), "file_id", "left_semi")

