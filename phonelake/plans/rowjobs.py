"""Row-level steps of the load, runnable on their own over the landing data.

Each function exposes one step of :mod:`phonelake.plans.ingest` -- cleaning, time and duration
parsing, in-file deduplication, id assignment and key resolution -- as a job over whole
landing tables, using the same expressions and operators as the load.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from phonelake.functions.cells import clean_cell, clean_columns, collapse_spaces
from phonelake.functions.numbers import parse_duration as duration_of
from phonelake.functions.times import parse_export_time
from phonelake.operators.dedupe import first_of_repeats
from phonelake.operators.keys import with_consecutive_ids
from phonelake.plans.ingest import (
    ARRIVAL,
    LoadOptions,
    arrival_order,
    contact_key,
    look_up,
    prepared_rows,
    resolve_contacts,
    resolve_locations,
)
from phonelake.plans.store import Store
from phonelake.schemas import ROW_TABLES
from phonelake.sources.landing import Landing
from phonelake.sources.manifest import classify_files

CHAT_CELLS = ["messenger", "time", "sender", "text"]

# Landing table and time column read by the time parser.
TIME_CELLS: tuple[tuple[str, str], ...] = (
    ("chat_rows", "time"),
    ("sms_rows", "time"),
    ("call_rows", "time"),
    ("keylog_rows", "time"),
    ("contact_rows", "last_contacted"),
    ("app_rows", "installed_date"),
)


def clean_cells(landing: Landing) -> DataFrame:
    """Chat rows, each line_id once, with cleaned messenger, time, sender and text."""
    rows = landing.rows("chat_rows").select("line_id", "file_id", "line_no", *CHAT_CELLS)
    return clean_columns(rows, CHAT_CELLS)


def parse_times(landing: Landing, year: int = 1900) -> DataFrame:
    """source_table, line_id, raw (cleaned, spaces collapsed), time_dt for every time cell."""
    parts = []
    for row_table, col in TIME_CELLS:
        rows = landing.rows(row_table).select("line_id", clean_cell(col).alias("__c"))
        parts.append(
            rows.select(
                F.lit(row_table).alias("source_table"),
                "line_id",
                collapse_spaces(F.col("__c")).alias("raw"),
                parse_export_time(F.col("__c"), year, cleaned=True).alias("time_dt"),
            )
        )
    return reduce(DataFrame.unionByName, parts)


def parse_durations(landing: Landing) -> DataFrame:
    """line_id, raw (cleaned cell), duration for every call row."""
    rows = landing.rows("call_rows").select("line_id", clean_cell("duration_sec").alias("raw"))
    return rows.select("line_id", "raw", duration_of(F.col("raw")).alias("duration"))


def dedupe_rows_in_file(landing: Landing) -> DataFrame:
    """Chat rows without in-file repeats (equal cleaned cells), each file's first copy kept."""
    return first_of_repeats(clean_cells(landing), CHAT_CELLS)


def assign_surrogate_keys(landing: Landing, start: int = 0) -> DataFrame:
    """line_id, message_id: consecutive ids above ``start`` for kept rows of loaded chat files."""
    files = classify_files(landing.files).where(
        (F.col("status") == "loaded") & (F.col("target_table") == "chat_messages")
    )
    kept = dedupe_rows_in_file(landing).join(files.select("file_id", "received_at"), "file_id")
    placed = kept.select("line_id", *(c for c in ARRIVAL if c != "line_id"))  # texts stay out of the sort
    return with_consecutive_ids(placed, arrival_order(), "message_id", start).select("line_id", "message_id")


def listed_contacts(store: Store) -> DataFrame:
    """Contacts stored from contact files only: the store before any fact table is loaded."""
    return store.provenance("contacts").where(F.col("origin") == "contacts")


def listed_locations(store: Store) -> DataFrame:
    return store.provenance("locations").where(F.col("origin") == "locations")


def _with_contacts(rows: DataFrame, store: Store, table: str, opts: LoadOptions) -> DataFrame:
    """Rows with their contact's id, details and origin; contacts not stored yet are appended."""
    key, carry = contact_key(table)
    rows = rows.withColumns({"__key": key, **{f"__c_{name}": value for name, value in carry.items()}})
    w = store.begin(f"resolve:{table}")
    ids = resolve_contacts(w, store, rows, table, opts)
    w.commit()
    details = store.provenance("contacts").select(
        "contact_id", "origin", F.col("phone_number").alias("contact_phone"), F.col("email_id").alias("contact_email")
    )
    return look_up(rows, ids.join(details, "contact_id"), "__key")


def resolve_contact_by_identifier(landing: Landing, store: Store, opts: LoadOptions = LoadOptions()) -> DataFrame:
    """line_id, sender, contact_id, created for chat rows, against the store's contacts.

    Unknown senders are appended to the store, so a second run creates nothing; ``created`` tells
    contacts made from senders from listed ones.
    """
    rows = prepared_rows(landing, classify_files(landing.files), "chat_messages")
    found = _with_contacts(rows, store, "chat_messages", opts)
    created = F.coalesce(F.col("origin") == "chat_messages", F.lit(False))
    return found.select("line_id", "sender", "contact_id", created.alias("created"))


def resolve_contact_by_details(landing: Landing, store: Store, opts: LoadOptions = LoadOptions()) -> DataFrame:
    """line_id, name, contact_id, contact_phone, contact_email for SMS rows of Name files.

    Unknown names are appended to the store with the phone number and email of their first row.
    """
    rows = prepared_rows(landing, classify_files(landing.files), "sms_messages").where(F.col("has_name"))
    found = _with_contacts(rows, store, "sms_messages", opts)
    return found.select("line_id", "name", "contact_id", "contact_phone", "contact_email")


def resolve_location(landing: Landing, store: Store) -> DataFrame:
    """source_table, line_id, location, location_id for SMS then call rows.

    Unknown locations are appended to the store, those of SMS rows first.
    """
    files, parts = classify_files(landing.files), []
    for table in ("sms_messages", "calls"):
        rows = prepared_rows(landing, files, table)
        w = store.begin(f"resolve:{table}")
        ids = resolve_locations(w, store, rows, table)
        w.commit()
        parts.append(
            look_up(rows, ids, "location").select(
                F.lit(ROW_TABLES[table][0]).alias("source_table"), "line_id", "location", "location_id"
            )
        )
    return parts[0].unionByName(parts[1])


def reject_nameless_contacts(store: Store) -> DataFrame:
    """Contact rows quarantined by the load because their name is missing."""
    return store.quarantine()


def build_contacts_dimension(store: Store) -> DataFrame:
    return store.provenance("contacts").select(
        "contact_id", "name", "phone_number", "email_id", "last_contacted", "last_contacted_dt", "origin"
    )


def build_locations_dimension(store: Store) -> DataFrame:
    return store.provenance("locations").select("location_id", "location_text", "origin")


__all__ = [
    "clean_cells",
    "parse_times",
    "parse_durations",
    "dedupe_rows_in_file",
    "assign_surrogate_keys",
    "resolve_contact_by_identifier",
    "resolve_contact_by_details",
    "resolve_location",
    "reject_nameless_contacts",
    "build_contacts_dimension",
    "build_locations_dimension",
]
