"""Table layouts: the raw landing tables, the export header signatures and the stored tables."""

from __future__ import annotations

from pyspark.sql import types as T

# Stored tables in the order a load fills them: dimensions first, then facts.
LOAD_ORDER: tuple[str, ...] = (
    "contacts",
    "locations",
    "installedapps",
    "keylogs",
    "sms_messages",
    "chat_messages",
    "calls",
)

# Header signatures that route an export file to a stored table, tried in this order.
# A file goes to the first table whose names all appear in its normalised header.
ROUTING: tuple[tuple[str, tuple[str, ...]], ...] = (
    ("keylogs", ("application", "time", "text")),
    ("sms_messages", ("sms_type", "time", "from_to", "text", "location")),
    ("chat_messages", ("messenger", "time", "sender", "text")),
    ("contacts", ("name", "phone_number", "email_id", "last_contacted")),
    ("calls", ("call_type", "time", "from_to", "duration_(sec)", "location")),
    ("installedapps", ("application_name", "package_name", "installed_date")),
    ("locations", ("location_text",)),
)

# Full column lists of the stored tables, derived columns included. Routing on these instead
# (strict routing) only accepts files that already carry every stored column.
DECLARED_ROUTING: tuple[tuple[str, tuple[str, ...]], ...] = (
    ("keylogs", ("application", "time", "time_dt", "text", "package_id")),
    ("sms_messages", ("sms_type", "time", "time_dt", "from_to", "text", "location_id", "contact_id")),
    ("chat_messages", ("messenger", "time", "time_dt", "sender", "text", "contact_id")),
    ("contacts", ("name", "phone_number", "email_id", "last_contacted", "last_contacted_dt")),
    ("calls", ("call_type", "time", "time_dt", "from_to", "duration", "location_id", "contact_id")),
    ("installedapps", ("application_name", "package_name", "installed_date")),
    ("locations", ("location_text",)),
)

# Landing row table holding the data rows of each stored table's files, and its text columns.
ROW_TABLES: dict[str, tuple[str, tuple[str, ...]]] = {
    "contacts": ("contact_rows", ("name", "phone_number", "email_id", "last_contacted")),
    "locations": ("location_rows", ("location_text",)),
    "installedapps": ("app_rows", ("application_name", "package_name", "installed_date")),
    "keylogs": ("keylog_rows", ("application", "time", "text", "package_id")),
    "sms_messages": ("sms_rows", ("sms_type", "time", "from_to", "text", "location", "name", "email_id")),
    "chat_messages": ("chat_rows", ("messenger", "time", "sender", "text")),
    "calls": ("call_rows", ("call_type", "time", "from_to", "duration_sec", "location", "name", "email_id")),
}

# Column of each table that carries the export time text.
TIME_COLUMN: dict[str, str] = {
    "contacts": "last_contacted",
    "installedapps": "installed_date",
    "keylogs": "time",
    "sms_messages": "time",
    "chat_messages": "time",
    "calls": "time",
}

MANIFEST = T.StructType(
    [
        T.StructField("file_id", T.LongType(), False),
        T.StructField("path", T.StringType(), False),
        T.StructField("header", T.ArrayType(T.StringType()), False),
        T.StructField("byte_size", T.LongType(), False),
        T.StructField("received_at", T.TimestampNTZType(), False),
    ]
)


def _fields(spec: str) -> T.StructType:
    out = []
    for part in spec.split(","):
        name, kind = part.split()
        out.append(T.StructField(name, {"L": T.LongType(), "S": T.StringType(), "T": T.TimestampNTZType()}[kind]))
    return T.StructType(out)


def row_table_schema(row_table: str) -> T.StructType:
    for _, (rt, cols) in ROW_TABLES.items():
        if rt == row_table:
            return _fields("line_id L, file_id L, line_no L, " + ", ".join(f"{c} S" for c in cols))
    raise KeyError(row_table)


# Stored tables: the primary key first.
STORED: dict[str, T.StructType] = {
    "contacts": _fields(
        "contact_id L, name S, phone_number S, email_id S, last_contacted S, last_contacted_dt T"
    ),
    "locations": _fields("location_id L, location_text S"),
    "installedapps": _fields("package_id L, application_name S, package_name S, installed_date T"),
    "keylogs": _fields("keylog_id L, application S, time S, time_dt T, text S, package_id L"),
    "sms_messages": _fields(
        "sms_id L, sms_type S, time S, time_dt T, from_to S, text S, location_id L, contact_id L"
    ),
    "chat_messages": _fields("message_id L, messenger S, time S, time_dt T, sender S, text S, contact_id L"),
    "calls": _fields(
        "call_id L, call_type S, time S, time_dt T, from_to S, duration L, location_id L, contact_id L"
    ),
}

PRIMARY_KEY: dict[str, str] = {t: s.fields[0].name for t, s in STORED.items()}

# Per-file outcome of a load.
REPORT = _fields(
    "file_id L, path S, target_table S, status S, rows_in L, duplicates L, rejected L, rows_out L"
)

# Rows of contact files that cannot be stored because the name is missing.
QUARANTINE = _fields(
    "line_id L, file_id L, line_no L, phone_number S, email_id S, last_contacted S"
)

# What a merged contact holds beyond its stored row.
MERGED_CONTACTS = T.StructType(
    [
        T.StructField("contact_id", T.LongType()),
        T.StructField("name", T.StringType()),
        *[T.StructField(c, T.ArrayType(T.StringType())) for c in ("other_names", "phone_numbers", "email_ids")],
    ]
)
