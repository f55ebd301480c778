"""Reference SQL (DuckDB dialect) for indexed search, published pages, changes of lists and SQL over the store."""

from __future__ import annotations

from phonelake.plans.reference_sql import UNIFIED_TIMELINE_SQL, clean, with_store

_TERMS = ["ok", "lol", "50%", "cl_ck", "école", "a\\b", "bksp", "555", "miss", "k"]
_LETTERS = "'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'"
_SEARCHED = {
    "chat": ("chat_messages", "message_id", ["sender", "text"], "time_dt DESC NULLS LAST"),
    "call": ("calls", "call_id", ["from_to", "call_type"], "time_dt DESC NULLS LAST"),
    "keylog": ("keylogs", "keylog_id", ["application", "text"], "time_dt DESC NULLS LAST"),
    "contact": ("contacts", "contact_id", ["name", "phone_number", "email_id"], "name NULLS FIRST"),
    "sms": ("sms_messages", "sms_id", ["from_to", "text"], "time_dt DESC NULLS LAST"),
    "app": ("installedapps", "package_id", ["application_name", "package_name"], "application_name NULLS FIRST"),
}

INDEXED_SEARCH_SQL = with_store(
    f", terms AS (SELECT unnest({_TERMS!r}) AS term)\n".replace("'a\\\\b'", "'a\\b'")
    + " UNION ALL ".join(
        f"SELECT term, '{kind}' AS kind, CAST(count({key}) AS BIGINT) AS hits, "
        f"CAST(first({key} ORDER BY {order}, {key}) AS BIGINT) AS first_id FROM terms LEFT JOIN {table} ON "
        + " OR ".join(f"translate({c}, {_LETTERS}) LIKE '%' || translate(term, {_LETTERS}) || '%'" for c in columns)
        + " GROUP BY term"
        for kind, (table, key, columns, order) in _SEARCHED.items()
    )
)

PUBLISH_TIMELINE_PAGES_SQL = f"""
SELECT CAST((rank - 1) // 50 + 1 AS BIGINT) AS page, CAST(count(*) AS BIGINT) AS items,
       arg_min(kind, rank) AS first_kind, arg_min(item_id, rank) AS first_id, first(time ORDER BY rank) AS newest,
       arg_max(kind, rank) AS last_kind, arg_max(item_id, rank) AS last_id, first(time ORDER BY rank DESC) AS oldest
FROM ({UNIFIED_TIMELINE_SQL}) GROUP BY 1
"""

SQL_OVER_STORE_SQL = with_store(
    """
, busiest AS (SELECT from_to FROM sms_messages WHERE from_to IS NOT NULL GROUP BY from_to ORDER BY count(*) DESC, from_to LIMIT 1)
SELECT CAST(location_id AS BIGINT) AS location_id, location_text, CAST(count(*) AS BIGINT) AS messages
FROM sms_messages LEFT JOIN locations USING (location_id) WHERE from_to IN (FROM busiest) GROUP BY ALL
"""
)

SCAN_TABLE_SQL = with_store("SELECT * EXCLUDE (file_id) FROM sms_messages")

_ENTRIES = {
    "contacts": ("contact_rows", ["name", "phone_number", "email_id"]),
    "installedapps": ("app_rows", ["application_name", "package_name"]),
    "locations": ("location_rows", ["location_text"]),
}

LIST_CHANGES_SQL = with_store(
    """
, lists AS (
  SELECT file_id, routed AS target_table, lag(file_id) OVER turn AS previous_file_id FROM loaded
  WHERE routed IN ('contacts', 'installedapps', 'locations')
  WINDOW turn AS (PARTITION BY routed, regexp_extract(path, '([^/]*)/[^/]*$', 1) ORDER BY received_at, file_id)
), entries AS ("""
    + " UNION ALL ".join(
        f"SELECT DISTINCT line_id, file_id, '{table}' AS target_table, [{', '.join(clean(c) for c in columns)}] AS entry FROM {rows}"
        for table, (rows, columns) in _ENTRIES.items()
    )
    + """), uses AS (
  SELECT l.*, entry, 1 AS change FROM lists l JOIN entries e ON l.file_id = e.file_id AND l.target_table = e.target_table
  UNION ALL SELECT l.*, entry, -1 FROM lists l JOIN entries e ON l.previous_file_id = e.file_id AND l.target_table = e.target_table
)
SELECT file_id, target_table, previous_file_id, entry, CAST(sum(change) AS BIGINT) AS change FROM uses GROUP BY ALL HAVING sum(change) <> 0
"""
)
