"""Reference SQL (DuckDB dialect) stating what the main jobs return, for testing them.

The statements read the landing tables as views named like the Parquet files
(``export_files``, ``chat_rows`` and so on) and rebuild the store with window functions, the
plain way: one global row_number per id sequence, one lookup per table. They are slow at
scale and exist only to compare the Spark jobs against on small data.
"""

from __future__ import annotations

from phonelake.functions.cells import NULL_TOKENS

# Unicode white space plus U+001C..U+001F, spelled out for RE2.
_WS = (
    r"[\t\n\x{0b}\x{0c}\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}"
    r"\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
)
_TOKENS = ", ".join("'" + t.replace("'", "''") + "'" for t in NULL_TOKENS)
_TIME_RE = r"^([A-Za-z]{3}) ([0-9]{1,2}), ([0-9]{1,2}):([0-9]{1,2}) ([AaPp][Mm])$"
_MONTHS = "['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec']"


def clean(c: str) -> str:
    return f"(CASE WHEN {c} IS NULL OR {c} IN ({_TOKENS}) THEN NULL ELSE regexp_replace({c}, '^{_WS}+|{_WS}+$', '', 'g') END)"


def collapse(c: str) -> str:
    return f"regexp_replace({c}, '{_WS}+', ' ', 'g')"


def parse_time(cleaned: str, year: int = 1900) -> str:
    x = collapse(cleaned)

    def part(i: int) -> str:
        return f"regexp_extract({x}, '{_TIME_RE}', {i})"

    month = f"list_position({_MONTHS}, lower({part(1)}))"
    hour = f"TRY_CAST({part(3)} AS INTEGER)"
    minute = f"TRY_CAST({part(4)} AS INTEGER)"
    h24 = f"(({hour} % 12) + CASE WHEN upper({part(5)}) = 'PM' THEN 12 ELSE 0 END)"
    text = (
        f"printf('%04d-%02d-%02d %02d:%02d', {year}, {month}, TRY_CAST({part(2)} AS INTEGER), {h24}, {minute})"
    )
    ok = f"(regexp_matches({x}, '{_TIME_RE}') AND {hour} BETWEEN 1 AND 12 AND {minute} BETWEEN 0 AND 59)"
    return f"(CASE WHEN {ok} THEN try_strptime({text}, '%Y-%m-%d %H:%M') END)"


_LAYOUT = "list_transform(header, lambda h: replace(lower(h), ' ', '_'))"
_FNAME = "regexp_extract(path, '[^/]*$')"
_ROUTES = [
    ("keylogs", ["application", "time", "text"]),
    ("sms_messages", ["sms_type", "time", "from_to", "text", "location"]),
    ("chat_messages", ["messenger", "time", "sender", "text"]),
    ("contacts", ["name", "phone_number", "email_id", "last_contacted"]),
    ("calls", ["call_type", "time", "from_to", "duration_(sec)", "location"]),
    ("installedapps", ["application_name", "package_name", "installed_date"]),
    ("locations", ["location_text"]),
]
_ROUTE = (
    "CASE "
    + " ".join(
        f"WHEN list_has_all(layout, [{', '.join(repr(c) for c in sig)}]) THEN '{t}'" for t, sig in _ROUTES
    )
    + " END"
)
_ARRIVAL = "received_at, file_id, line_no, line_id"
_AS_OF = "'2025-01-01 00:00:00'"


def _rows(table: str, row_table: str, cols: list[str], extra: str = "") -> str:
    cleaned = ", ".join(f"{clean('r.' + c)} AS {c}" for c in cols)
    return (
        f"SELECT r.line_id, r.file_id, r.line_no, f.received_at, f.has_name, {cleaned}{extra} "
        f"FROM (SELECT DISTINCT * FROM {row_table}) r JOIN loaded f ON r.file_id = f.file_id "
        f"AND f.routed = '{table}'"
    )


def _dedupe(src: str, keys: list[str]) -> str:
    return (
        f"SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY file_id, {', '.join(keys)} "
        f"ORDER BY line_no) AS rn FROM {src}) WHERE rn = 1"
    )


def _first_keys(src: str, key: str, cols: str) -> str:
    return (
        f"SELECT * EXCLUDE (rn) FROM (SELECT {key} AS k, {cols}, {_ARRIVAL}, row_number() OVER "
        f"(PARTITION BY {key} ORDER BY {_ARRIVAL}) AS rn FROM {src} WHERE {key} IS NOT NULL) WHERE rn = 1"
    )


def _new_contacts(src: str, prev: str, origin: str) -> str:
    firsts = _first_keys(src, "ckey", "from_to AS phone, cemail AS email")
    return (
        f"SELECT (SELECT coalesce(max(contact_id), 0) FROM {prev}) + row_number() OVER (ORDER BY {_ARRIVAL}) "
        f"AS contact_id, k AS name, phone AS phone_number, email AS email_id, {_AS_OF} AS last_contacted, "
        f"CAST({_AS_OF} AS TIMESTAMP) AS last_contacted_dt, '{origin}' AS origin FROM ({firsts}) x "
        f"WHERE NOT EXISTS (SELECT 1 FROM {prev} p WHERE p.name = x.k)"
    )


def _new_locations(src: str, prev: str, origin: str) -> str:
    firsts = _first_keys(src, "location", "1 AS one")
    return (
        f"SELECT (SELECT coalesce(max(location_id), 0) FROM {prev}) + row_number() OVER (ORDER BY {_ARRIVAL}) "
        f"AS location_id, k AS location_text, '{origin}' AS origin FROM ({firsts}) x "
        f"WHERE NOT EXISTS (SELECT 1 FROM {prev} p WHERE p.location_text = x.k)"
    )


_SMS_COLS = ["sms_type", "time", "from_to", "text", "location", "name", "email_id"]
_CALL_COLS = ["call_type", "time", "from_to", "duration_sec", "location", "name", "email_id"]
_CKEY = (
    ", CASE WHEN f.has_name THEN {n} ELSE {f} END AS ckey, CASE WHEN f.has_name THEN {e} ELSE {f} END AS cemail"
)


def _ckey() -> str:
    return _CKEY.format(n=clean("r.name"), f=clean("r.from_to"), e=clean("r.email_id"))


def _duration(c: str) -> str:
    d = f"regexp_replace(coalesce({c}, ''), '[^0-9]', '', 'g')"
    return f"(CASE WHEN {d} = '' THEN 0 ELSE TRY_CAST({d} AS BIGINT) END)"


STORE_CTES = f"""
files AS (
  SELECT file_id, path, received_at, {_LAYOUT} AS layout,
         coalesce(contains({_FNAME}, '.') AND lower(regexp_extract({_FNAME}, '\\.([^.]*)$', 1)) IN ('csv', 'xlsx'), false) AS admitted
  FROM export_files
),
cls AS (
  SELECT *, {_ROUTE} AS routed, list_contains(layout, 'name') AS has_name,
         CASE WHEN NOT admitted THEN 'refused' WHEN {_ROUTE} IS NULL THEN 'unrouted' ELSE 'loaded' END AS status
  FROM files
),
loaded AS (SELECT * FROM cls WHERE status = 'loaded'),
c_in AS ({_rows("contacts", "contact_rows", ["name", "phone_number", "email_id", "last_contacted"])}),
c_kept AS ({_dedupe("c_in", ["name", "phone_number", "email_id", "last_contacted"])}),
c0 AS (
  SELECT row_number() OVER (ORDER BY {_ARRIVAL}) AS contact_id, name, phone_number, email_id, last_contacted,
         {parse_time("last_contacted")} AS last_contacted_dt, 'contacts' AS origin, file_id, line_id
  FROM c_kept WHERE name IS NOT NULL
),
l_in AS ({_rows("locations", "location_rows", ["location_text"])}),
l_kept AS ({_dedupe("l_in", ["location_text"])}),
l0 AS (SELECT row_number() OVER (ORDER BY {_ARRIVAL}) AS location_id, location_text, 'locations' AS origin FROM l_kept),
a_in AS (SELECT * EXCLUDE (installed_date), {parse_time("installed_date")} AS installed_date
         FROM ({_rows("installedapps", "app_rows", ["application_name", "package_name", "installed_date"])})),
a_kept AS ({_dedupe("a_in", ["application_name", "package_name", "installed_date"])}),
installedapps AS (
  SELECT row_number() OVER (ORDER BY {_ARRIVAL}) AS package_id, application_name, package_name, installed_date, file_id
  FROM a_kept
),
k_in AS (SELECT * EXCLUDE (package_id), {parse_time("time")} AS time_dt,
                CASE WHEN regexp_matches(package_id, '^[+-]?[0-9]+$') THEN TRY_CAST(package_id AS BIGINT) END AS package_id
         FROM ({_rows("keylogs", "keylog_rows", ["application", "time", "text", "package_id"])})),
k_kept AS ({_dedupe("k_in", ["application", "time", "text", "package_id"])}),
keylogs AS (
  SELECT row_number() OVER (ORDER BY {_ARRIVAL}) AS keylog_id, application, time, time_dt, text, package_id, file_id
  FROM k_kept
),
s_in AS ({_rows("sms_messages", "sms_rows", _SMS_COLS, _ckey())}),
s_newc AS ({_new_contacts("s_in", "c0", "sms_messages")}),
c1 AS (SELECT contact_id, name, phone_number, email_id, last_contacted, last_contacted_dt, origin FROM c0
       UNION ALL SELECT * FROM s_newc),
s_newl AS ({_new_locations("s_in", "l0", "sms_messages")}),
l1 AS (SELECT * FROM l0 UNION ALL SELECT * FROM s_newl),
s_res AS (
  SELECT s.*, {parse_time("s.time")} AS time_dt, c.contact_id, l.location_id
  FROM s_in s
  LEFT JOIN (SELECT name, min(contact_id) AS contact_id FROM c1 GROUP BY name) c ON s.ckey = c.name
  LEFT JOIN (SELECT location_text, min(location_id) AS location_id FROM l1 GROUP BY location_text) l
    ON s.location = l.location_text
),
s_kept AS ({_dedupe("s_res", ["sms_type", "time", "from_to", "text", "location_id", "contact_id"])}),
sms_messages AS (
  SELECT row_number() OVER (ORDER BY {_ARRIVAL}) AS sms_id, sms_type, time, time_dt, from_to, text, location_id,
         contact_id, file_id
  FROM s_kept
),
ch_in AS (SELECT *, sender AS ckey, sender AS from_to, sender AS cemail
          FROM ({_rows("chat_messages", "chat_rows", ["messenger", "time", "sender", "text"])})),
ch_newc AS ({_new_contacts("ch_in", "c1", "chat_messages")}),
c2 AS (SELECT * FROM c1 UNION ALL SELECT * FROM ch_newc),
ch_res AS (
  SELECT s.*, {parse_time("s.time")} AS time_dt, c.contact_id
  FROM ch_in s LEFT JOIN (SELECT name, min(contact_id) AS contact_id FROM c2 GROUP BY name) c ON s.ckey = c.name
),
ch_kept AS ({_dedupe("ch_res", ["messenger", "time", "sender", "text", "contact_id"])}),
chat_messages AS (
  SELECT row_number() OVER (ORDER BY {_ARRIVAL}) AS message_id, messenger, time, time_dt, sender, text, contact_id,
         file_id
  FROM ch_kept
),
cl_in AS (SELECT *, {_duration("duration_sec")} AS duration FROM ({_rows("calls", "call_rows", _CALL_COLS, _ckey())})),
cl_newc AS ({_new_contacts("cl_in", "c2", "calls")}),
contacts AS (SELECT * FROM c2 UNION ALL SELECT * FROM cl_newc),
cl_newl AS ({_new_locations("cl_in", "l1", "calls")}),
locations AS (SELECT * FROM l1 UNION ALL SELECT * FROM cl_newl),
cl_res AS (
  SELECT s.*, {parse_time("s.time")} AS time_dt, c.contact_id, l.location_id
  FROM cl_in s
  LEFT JOIN (SELECT name, min(contact_id) AS contact_id FROM contacts GROUP BY name) c ON s.ckey = c.name
  LEFT JOIN (SELECT location_text, min(location_id) AS location_id FROM locations GROUP BY location_text) l
    ON s.location = l.location_text
),
cl_kept AS ({_dedupe("cl_res", ["call_type", "time", "from_to", "duration", "location_id", "contact_id"])}),
calls AS (
  SELECT row_number() OVER (ORDER BY {_ARRIVAL}) AS call_id, call_type, time, time_dt, from_to, duration, location_id,
         contact_id, file_id
  FROM cl_kept
),
rows_in AS (
  SELECT file_id, count(*) AS n FROM (
    SELECT file_id FROM c_in UNION ALL SELECT file_id FROM l_in UNION ALL SELECT file_id FROM a_in
    UNION ALL SELECT file_id FROM k_in UNION ALL SELECT file_id FROM s_in UNION ALL SELECT file_id FROM ch_in
    UNION ALL SELECT file_id FROM cl_in) GROUP BY file_id
),
rows_out AS (
  SELECT file_id, count(*) AS n FROM (
    SELECT file_id FROM c0 UNION ALL SELECT file_id FROM l_kept UNION ALL SELECT file_id FROM installedapps
    UNION ALL SELECT file_id FROM keylogs UNION ALL SELECT file_id FROM sms_messages
    UNION ALL SELECT file_id FROM chat_messages UNION ALL SELECT file_id FROM calls) GROUP BY file_id
),
rejected AS (SELECT file_id, count(*) AS n FROM c_kept WHERE name IS NULL GROUP BY file_id),
report AS (
  SELECT f.file_id, f.path, f.routed AS target_table, f.status,
         coalesce(i.n, 0) AS rows_in, coalesce(i.n, 0) - coalesce(j.n, 0) - coalesce(o.n, 0) AS duplicates,
         coalesce(j.n, 0) AS rejected, coalesce(o.n, 0) AS rows_out
  FROM cls f LEFT JOIN rows_in i ON f.file_id = i.file_id LEFT JOIN rows_out o ON f.file_id = o.file_id
  LEFT JOIN rejected j ON f.file_id = j.file_id
)
"""


def with_store(select: str) -> str:
    """A statement over the rebuilt store: ``select`` may name any CTE of STORE_CTES."""
    return f"WITH {STORE_CTES}\n{select}"


def _rank(order: str) -> str:
    return f"CAST(row_number() OVER (ORDER BY {order}) AS BIGINT) AS rank"


INGEST_END_TO_END_SQL = with_store(
    "SELECT file_id, path, target_table, status, CAST(rows_in AS BIGINT) AS rows_in, "
    "CAST(duplicates AS BIGINT) AS duplicates, CAST(rejected AS BIGINT) AS rejected, "
    "CAST(rows_out AS BIGINT) AS rows_out FROM report"
)

BUILD_CONTACTS_DIMENSION_SQL = with_store(
    "SELECT CAST(contact_id AS BIGINT) AS contact_id, name, phone_number, email_id, last_contacted, "
    "last_contacted_dt, origin FROM contacts"
)

BUILD_LOCATIONS_DIMENSION_SQL = with_store(
    "SELECT CAST(location_id AS BIGINT) AS location_id, location_text, origin FROM locations"
)

INGEST_SMS_SQL = with_store(
    "SELECT CAST(sms_id AS BIGINT) AS sms_id, sms_type, time, time_dt, from_to, text, "
    "CAST(location_id AS BIGINT) AS location_id, CAST(contact_id AS BIGINT) AS contact_id FROM sms_messages"
)

INGEST_KEYLOGS_SQL = with_store(
    "SELECT CAST(keylog_id AS BIGINT) AS keylog_id, application, time, time_dt, text, package_id FROM keylogs"
)

INGEST_INSTALLED_APPS_SQL = with_store(
    "SELECT CAST(package_id AS BIGINT) AS package_id, application_name, package_name, installed_date "
    "FROM installedapps"
)

CHAT_INBOX_SQL = with_store(
    f"""
, latest AS (
  SELECT sender AS name, text AS last_message, time_dt AS time,
         row_number() OVER (PARTITION BY sender ORDER BY time_dt DESC NULLS LAST, message_id) AS rn
  FROM chat_messages WHERE sender IS NOT NULL
), lines AS (
  SELECT name, last_message, time FROM latest WHERE rn = 1
  UNION ALL SELECT NULL, NULL, NULL FROM (SELECT 1 FROM chat_messages WHERE sender IS NULL LIMIT 1)
)
SELECT {_rank("time DESC NULLS LAST, name NULLS FIRST")}, name, last_message, time FROM lines
"""
)

LIST_CALLS_SQL = with_store(
    f"SELECT {_rank('time_dt DESC NULLS LAST, call_id')}, from_to, call_type, time_dt AS time, duration FROM calls"
)

LIST_SMS_SQL = with_store(
    f"SELECT {_rank('time_dt DESC NULLS LAST, sms_id')}, from_to, text, time_dt AS time FROM sms_messages"
)

LIST_CONTACTS_SQL = with_store(
    f"SELECT {_rank('name NULLS FIRST, contact_id')}, CAST(contact_id AS BIGINT) AS contact_id, name, "
    "phone_number, email_id, last_contacted, last_contacted_dt FROM contacts"
)

CONTACT_ACTIVITY_SUMMARY_SQL = with_store(
    """
SELECT CAST(c.contact_id AS BIGINT) AS contact_id, c.name,
       CAST(coalesce(s.n, 0) AS BIGINT) AS sms_count, CAST(coalesce(h.n, 0) AS BIGINT) AS chat_count,
       CAST(coalesce(k.n, 0) AS BIGINT) AS call_count, CAST(coalesce(k.secs, 0) AS BIGINT) AS call_seconds,
       greatest(s.t, h.t, k.t) AS last_activity
FROM contacts c
LEFT JOIN (SELECT contact_id, count(*) n, max(time_dt) t FROM sms_messages GROUP BY 1) s ON c.contact_id = s.contact_id
LEFT JOIN (SELECT contact_id, count(*) n, max(time_dt) t FROM chat_messages GROUP BY 1) h ON c.contact_id = h.contact_id
LEFT JOIN (SELECT contact_id, count(*) n, max(time_dt) t, sum(duration) secs FROM calls GROUP BY 1) k
  ON c.contact_id = k.contact_id
"""
)

LIST_KEYLOGS_SQL = with_store(
    f"SELECT {_rank('time_dt DESC NULLS LAST, keylog_id')}, CAST(keylog_id AS BIGINT) AS keylog_id, application, "
    "time, time_dt, text, package_id FROM keylogs"
)

LIST_INSTALLED_APPS_SQL = with_store(
    f"SELECT {_rank('application_name NULLS FIRST, package_id')}, CAST(package_id AS BIGINT) AS package_id, "
    "application_name, package_name, installed_date FROM installedapps"
)

UNIFIED_TIMELINE_SQL = with_store(
    f"""
, t AS (
  SELECT 'sms' AS kind, sms_id AS item_id, time_dt AS time, from_to AS party, text AS detail FROM sms_messages
  UNION ALL SELECT 'chat', message_id, time_dt, sender, text FROM chat_messages
  UNION ALL SELECT 'call', call_id, time_dt, from_to, call_type FROM calls
  UNION ALL SELECT 'keylog', keylog_id, time_dt, application, text FROM keylogs
)
SELECT {_rank('time DESC NULLS LAST, kind, item_id')}, kind, CAST(item_id AS BIGINT) AS item_id, time, party, detail
FROM t
"""
)

ALL_SMS_THREADS_SQL = with_store(
    """
SELECT CAST(sms_id AS BIGINT) AS sms_id, from_to,
       CAST(row_number() OVER (PARTITION BY from_to ORDER BY time_dt DESC NULLS LAST, sms_id) AS BIGINT) AS thread_rank,
       CAST(count(*) OVER (PARTITION BY from_to) AS BIGINT) AS thread_size, time_dt
FROM sms_messages WHERE from_to IS NOT NULL
"""
)

CHAT_THREAD_SQL = with_store(
    f"""
, who AS (
  SELECT sender FROM chat_messages WHERE sender IS NOT NULL AND sender <> 'You'
  GROUP BY sender ORDER BY count(*) DESC, sender LIMIT 1
)
SELECT {_rank('time_dt NULLS FIRST, message_id')}, CAST(message_id AS BIGINT) AS message_id, messenger, time, time_dt,
       sender, text, CAST(contact_id AS BIGINT) AS contact_id
FROM chat_messages WHERE sender = 'You' OR sender IN (SELECT sender FROM who)
"""
)

SMS_THREAD_SQL = with_store(
    f"""
, who AS (
  SELECT from_to FROM sms_messages WHERE from_to IS NOT NULL GROUP BY from_to ORDER BY count(*) DESC, from_to LIMIT 1
)
SELECT {_rank('time_dt DESC NULLS LAST, sms_id')}, CAST(sms_id AS BIGINT) AS sms_id, sms_type, time, time_dt, from_to,
       text, CAST(location_id AS BIGINT) AS location_id, CAST(contact_id AS BIGINT) AS contact_id
FROM sms_messages WHERE from_to IN (SELECT from_to FROM who)
"""
)

DAILY_MESSAGE_VOLUME_SQL = with_store(
    """
, t AS (
  SELECT 'sms' AS channel, time_dt, sms_type = 'sent' AS out FROM sms_messages
  UNION ALL SELECT 'chat', time_dt, sender = 'You' FROM chat_messages
  UNION ALL SELECT 'call', time_dt, call_type = 'outgoing' FROM calls
)
SELECT channel, CAST(time_dt AS DATE) AS day, CAST(count(*) AS BIGINT) AS items,
       CAST(count(*) FILTER (WHERE out) AS BIGINT) AS outgoing
FROM t GROUP BY 1, 2
"""
)

HOURLY_ACTIVITY_PROFILE_SQL = with_store(
    """
, t AS (
  SELECT 'sms' AS channel, time_dt FROM sms_messages UNION ALL SELECT 'chat', time_dt FROM chat_messages
  UNION ALL SELECT 'call', time_dt FROM calls UNION ALL SELECT 'keylog', time_dt FROM keylogs
), c AS (SELECT channel, CAST(hour(time_dt) AS INTEGER) AS hour, count(*) AS items FROM t GROUP BY 1, 2)
SELECT channel, hour, CAST(items AS BIGINT) AS items, items / sum(items) OVER (PARTITION BY channel) AS share FROM c
"""
)

TOP_CORRESPONDENTS_SQL = with_store(
    """
, a AS (
  SELECT c.contact_id, c.name,
         (SELECT count(*) FROM sms_messages s WHERE s.contact_id = c.contact_id)
         + (SELECT count(*) FROM chat_messages h WHERE h.contact_id = c.contact_id)
         + (SELECT count(*) FROM calls k WHERE k.contact_id = c.contact_id) AS interactions
  FROM contacts c
)
SELECT CAST(row_number() OVER (ORDER BY interactions DESC, contact_id) AS BIGINT) AS rank,
       CAST(contact_id AS BIGINT) AS contact_id, name, CAST(interactions AS BIGINT) AS interactions
FROM a WHERE interactions > 0 ORDER BY interactions DESC, contact_id LIMIT 20
"""
)

CALL_STATS_BY_TYPE_SQL = with_store(
    """
SELECT call_type, CAST(count(*) AS BIGINT) AS calls, CAST(sum(duration) AS BIGINT) AS total_seconds,
       CAST(avg(duration) AS DOUBLE) AS avg_seconds, CAST(max(duration) AS BIGINT) AS max_seconds,
       CAST(count(*) FILTER (WHERE duration = 0) AS BIGINT) AS zero_calls
FROM calls GROUP BY call_type
"""
)

LOCATION_ACTIVITY_SQL = with_store(
    """
, u AS (
  SELECT location_id, 1 AS s, 0 AS c FROM sms_messages WHERE location_id IS NOT NULL
  UNION ALL SELECT location_id, 0, 1 FROM calls WHERE location_id IS NOT NULL
)
SELECT CAST(u.location_id AS BIGINT) AS location_id, l.location_text, CAST(sum(s) AS BIGINT) AS sms_count,
       CAST(sum(c) AS BIGINT) AS call_count
FROM u LEFT JOIN locations l ON u.location_id = l.location_id GROUP BY u.location_id, l.location_text
"""
)

SMS_CONVERSATION_SUMMARY_SQL = with_store(
    """
SELECT from_to, CAST(count(*) FILTER (WHERE sms_type = 'sent') AS BIGINT) AS sent,
       CAST(count(*) FILTER (WHERE sms_type = 'received') AS BIGINT) AS received,
       CAST(count(*) FILTER (WHERE sms_type IS NULL OR sms_type NOT IN ('sent', 'received')) AS BIGINT) AS other,
       min(time_dt) AS first_time, max(time_dt) AS last_time
FROM sms_messages WHERE from_to IS NOT NULL GROUP BY from_to
"""
)

KEYLOG_APP_USAGE_SQL = with_store(
    """
SELECT k.package_id, CAST(count(*) AS BIGINT) AS keylogs, CAST(coalesce(sum(length(k.text)), 0) AS BIGINT) AS characters,
       CAST(count(DISTINCT k.application) AS BIGINT) AS applications, any_value(a.application_name) AS app_name
FROM keylogs k LEFT JOIN installedapps a ON k.package_id = a.package_id GROUP BY k.package_id
"""
)

MESSENGER_BREAKDOWN_SQL = with_store(
    """
SELECT messenger, CAST(count(*) AS BIGINT) AS messages, CAST(count(DISTINCT sender) AS BIGINT) AS senders,
       CAST(count(*) FILTER (WHERE sender = 'You') AS BIGINT) AS owner_messages
FROM chat_messages GROUP BY messenger
"""
)

CHAT_SESSIONS_SQL = with_store(
    """
, m AS (
  SELECT sender, time_dt, count(*) AS n FROM chat_messages WHERE sender IS NOT NULL AND time_dt IS NOT NULL
  GROUP BY sender, time_dt
),
s AS (
  SELECT sender, time_dt, n,
         CASE WHEN lag(time_dt) OVER w IS NULL OR time_dt > lag(time_dt) OVER w + INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS st
  FROM m WINDOW w AS (PARTITION BY sender ORDER BY time_dt)
),
k AS (SELECT sender, time_dt, n, sum(st) OVER (PARTITION BY sender ORDER BY time_dt) AS session_no FROM s)
SELECT sender, CAST(session_no AS BIGINT) AS session_no, min(time_dt) AS start_time, max(time_dt) AS end_time,
       CAST(sum(n) AS BIGINT) AS messages
FROM k GROUP BY sender, session_no
"""
)

SMS_REPLY_LATENCY_SQL = with_store(
    """
, b AS (SELECT * FROM sms_messages WHERE from_to IS NOT NULL AND time_dt IS NOT NULL),
r AS (
  SELECT x.from_to, x.sms_id, x.time_dt,
         (SELECT min(y.time_dt) FROM b y WHERE y.from_to = x.from_to AND y.sms_type = 'sent' AND y.time_dt >= x.time_dt)
           AS reply
  FROM b x WHERE x.sms_type = 'received'
)
SELECT from_to, CAST(count(*) AS BIGINT) AS received, CAST(count(reply) AS BIGINT) AS replied,
       avg(date_diff('second', time_dt, reply) / 60.0) AS avg_minutes
FROM r GROUP BY from_to
"""
)

CROSS_FILE_DUPLICATES_SQL = with_store(
    """
, g AS (
  SELECT message_id, min(message_id) OVER (PARTITION BY messenger, time, sender, text) AS first_message_id
  FROM chat_messages
)
SELECT CAST(message_id AS BIGINT) AS message_id, CAST(first_message_id AS BIGINT) AS first_message_id
FROM g WHERE message_id > first_message_id
"""
)

ORPHAN_REFERENCES_SQL = with_store(
    """
SELECT 'keylogs' AS source_table, CAST(keylog_id AS BIGINT) AS item_id, 'package_id' AS "column", package_id AS value
FROM keylogs WHERE package_id IS NOT NULL AND package_id NOT IN (SELECT package_id FROM installedapps)
UNION ALL SELECT 'sms_messages', sms_id, 'contact_id', contact_id FROM sms_messages
  WHERE contact_id IS NOT NULL AND contact_id NOT IN (SELECT contact_id FROM contacts)
UNION ALL SELECT 'chat_messages', message_id, 'contact_id', contact_id FROM chat_messages
  WHERE contact_id IS NOT NULL AND contact_id NOT IN (SELECT contact_id FROM contacts)
UNION ALL SELECT 'calls', call_id, 'contact_id', contact_id FROM calls
  WHERE contact_id IS NOT NULL AND contact_id NOT IN (SELECT contact_id FROM contacts)
UNION ALL SELECT 'sms_messages', sms_id, 'location_id', location_id FROM sms_messages
  WHERE location_id IS NOT NULL AND location_id NOT IN (SELECT location_id FROM locations)
UNION ALL SELECT 'calls', call_id, 'location_id', location_id FROM calls
  WHERE location_id IS NOT NULL AND location_id NOT IN (SELECT location_id FROM locations)
"""
)

DUPLICATE_CONTACT_NAMES_SQL = with_store(
    """
SELECT name, CAST(count(*) AS BIGINT) AS contacts, CAST(min(contact_id) AS BIGINT) AS chosen_id,
       list_sort(list(CAST(contact_id AS BIGINT))) AS ids
FROM contacts GROUP BY name HAVING count(*) > 1
"""
)

MESSAGE_DIRECTION_SQL = with_store(
    """
SELECT 'sms_messages' AS source_table, CAST(sms_id AS BIGINT) AS item_id,
       CASE WHEN sms_type = 'sent' THEN 'outgoing' ELSE 'incoming' END AS direction FROM sms_messages
UNION ALL
SELECT 'chat_messages', message_id, CASE WHEN sender = 'You' THEN 'outgoing' ELSE 'incoming' END FROM chat_messages
"""
)

DISPLAY_FIELDS_SQL = with_store(
    """
SELECT CAST(contact_id AS BIGINT) AS contact_id,
       CASE WHEN phone_number IS NULL OR phone_number = '' THEN coalesce(email_id, '') ELSE phone_number END AS handle,
       coalesce(phone_number, '') AS phone_text, coalesce(email_id, '') AS email_text
FROM contacts
"""
)

MESSAGE_PREVIEW_SQL = with_store(
    "SELECT CAST(message_id AS BIGINT) AS message_id, substring(coalesce(text, ''), 1, 30) AS preview FROM chat_messages"
)

FORMAT_TIMES_SQL = with_store(
    """
SELECT CAST(message_id AS BIGINT) AS message_id,
       coalesce(strftime(time_dt, '%b %d, %I:%M %p'), time) AS long_time,
       CASE WHEN time_dt IS NULL THEN 'Invalid Date'
            ELSE CAST(CASE WHEN hour(time_dt) % 12 = 0 THEN 12 ELSE hour(time_dt) % 12 END AS VARCHAR) || ':'
                 || lpad(CAST(minute(time_dt) AS VARCHAR), 2, '0') || ' ' || CASE WHEN hour(time_dt) < 12 THEN 'AM' ELSE 'PM' END
       END AS clock_time
FROM chat_messages
"""
)


def _search_sql(table: str, id_col: str, columns: list[str], order: str, term: str) -> str:
    pattern = "%" + term.translate(str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")) + "%"
    pattern = pattern.replace("'", "''")
    fold = "translate({c}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
    cond = " OR ".join(f"coalesce({fold.format(c=c)} LIKE '{pattern}', false)" for c in columns)
    return with_store(
        f"SELECT CAST(row_number() OVER (ORDER BY {order}) AS BIGINT) AS rank, * FROM "
        f"(SELECT * EXCLUDE (file_id) FROM {table} WHERE {cond} ORDER BY {order} LIMIT 50)"
    )


SEARCH_CHATS_SQL = _search_sql(
    "chat_messages", "message_id", ["sender", "text"], "time_dt DESC NULLS LAST, message_id", "ok"
)
SEARCH_CALLS_SQL = _search_sql("calls", "call_id", ["from_to", "call_type"], "time_dt DESC NULLS LAST, call_id", "miss")
SEARCH_KEYLOGS_SQL = _search_sql(
    "keylogs", "keylog_id", ["application", "text"], "time_dt DESC NULLS LAST, keylog_id", "bksp"
)
SEARCH_SMS_SQL = _search_sql("sms_messages", "sms_id", ["from_to", "text"], "time_dt DESC NULLS LAST, sms_id", "lol")
SEARCH_APPS_SQL = _search_sql(
    "installedapps",
    "package_id",
    ["application_name", "package_name"],
    "application_name NULLS FIRST, package_id",
    "chat",
)

ADMIT_FILES_SQL = f"""
SELECT file_id, path,
       coalesce(contains({_FNAME}, '.') AND lower(regexp_extract({_FNAME}, '\\.([^.]*)$', 1)) IN ('csv', 'xlsx'), false)
         AS admitted
FROM export_files
"""

ROUTE_BY_HEADER_SQL = f"SELECT file_id, {_ROUTE} AS target_table FROM (SELECT file_id, {_LAYOUT} AS layout FROM export_files)"

NORMALIZE_HEADERS_SQL = """
SELECT file_id, CAST(generate_subscripts(header, 1) AS INTEGER) AS position, unnest(header) AS raw_name,
       replace(lower(unnest(header)), ' ', '_') AS name
FROM export_files
"""

CLEAN_CELLS_SQL = (
    "SELECT line_id, file_id, line_no, "
    + ", ".join(f"{clean(c)} AS {c}" for c in ["messenger", "time", "sender", "text"])
    + " FROM (SELECT DISTINCT * FROM chat_rows)"
)

PARSE_DURATION_SQL = (
    f"SELECT line_id, raw, {_duration('raw')} AS duration FROM "
    f"(SELECT line_id, {clean('duration_sec')} AS raw FROM (SELECT DISTINCT * FROM call_rows))"
)

PARSE_TIMES_SQL = " UNION ALL ".join(
    f"SELECT '{rt}' AS source_table, line_id, {collapse('c')} AS raw, {parse_time('c')} AS time_dt "
    f"FROM (SELECT line_id, {clean(col)} AS c FROM (SELECT DISTINCT * FROM {rt}))"
    for rt, col in [
        ("chat_rows", "time"),
        ("sms_rows", "time"),
        ("call_rows", "time"),
        ("keylog_rows", "time"),
        ("contact_rows", "last_contacted"),
        ("app_rows", "installed_date"),
    ]
)

DEDUPE_ROWS_IN_FILE_SQL = (
    "SELECT line_id, file_id, line_no, messenger, time, sender, text FROM (SELECT *, row_number() OVER "
    "(PARTITION BY file_id, messenger, time, sender, text ORDER BY line_no) AS rn FROM ("
    + CLEAN_CELLS_SQL
    + ")) WHERE rn = 1"
)

REDELIVERED_ROWS_SQL = " UNION ALL ".join(
    f"SELECT '{rt}' AS table_name, line_id, CAST(count(*) AS BIGINT) AS copies FROM {rt} GROUP BY line_id "
    "HAVING count(*) > 1"
    for rt in ["chat_rows", "sms_rows", "call_rows", "keylog_rows", "contact_rows", "app_rows", "location_rows"]
)


def _facts_alone(prefix: str, src: str, table: str, contacts: str, locations: str | None) -> str:
    """CTEs loading one fact table onto the listed contacts (and locations) only."""
    parts = [f"{prefix}_newc AS ({_new_contacts(src, contacts, table)})"]
    parts.append(
        f"{prefix}_c AS (SELECT contact_id, name FROM {contacts} UNION ALL SELECT contact_id, name FROM {prefix}_newc)"
    )
    joins = (
        f"LEFT JOIN (SELECT name, min(contact_id) AS contact_id FROM {prefix}_c GROUP BY name) c ON s.ckey = c.name"
    )
    cols = "c.contact_id"
    if locations:
        parts.append(f"{prefix}_newl AS ({_new_locations(src, locations, table)})")
        parts.append(
            f"{prefix}_l AS (SELECT location_id, location_text FROM {locations} UNION ALL "
            f"SELECT location_id, location_text FROM {prefix}_newl)"
        )
        joins += (
            f" LEFT JOIN (SELECT location_text, min(location_id) AS location_id FROM {prefix}_l GROUP BY location_text) l"
            " ON s.location = l.location_text"
        )
        cols += ", l.location_id"
    parts.append(f"{prefix}_res AS (SELECT s.*, {parse_time('s.time')} AS time_dt, {cols} FROM {src} s {joins})")
    return ",\n".join(parts)


INGEST_CHATS_SQL = with_store(
    ", "
    + _facts_alone("x", "ch_in", "chat_messages", "c0", None)
    + f""",
x_kept AS ({_dedupe("x_res", ["messenger", "time", "sender", "text", "contact_id"])})
SELECT CAST(row_number() OVER (ORDER BY {_ARRIVAL}) AS BIGINT) AS message_id, messenger, time, time_dt, sender, text,
       CAST(contact_id AS BIGINT) AS contact_id
FROM x_kept
"""
)

STREAM_INGEST_CHATS_SQL = INGEST_CHATS_SQL
STREAM_RESTART_FROM_CHECKPOINT_SQL = INGEST_CHATS_SQL
STREAM_CHAT_INBOX_SQL = CHAT_INBOX_SQL

INGEST_CALLS_SQL = with_store(
    ", "
    + _facts_alone("x", "cl_in", "calls", "c0", "l0")
    + f""",
x_kept AS ({_dedupe("x_res", ["call_type", "time", "from_to", "duration", "location_id", "contact_id"])})
SELECT CAST(row_number() OVER (ORDER BY {_ARRIVAL}) AS BIGINT) AS call_id, call_type, time, time_dt, from_to, duration,
       CAST(location_id AS BIGINT) AS location_id, CAST(contact_id AS BIGINT) AS contact_id
FROM x_kept
"""
)

INGEST_CONTACTS_SQL = with_store(
    "SELECT CAST(contact_id AS BIGINT) AS contact_id, name, phone_number, email_id, last_contacted, last_contacted_dt "
    "FROM c0"
)

INGEST_LOCATIONS_SQL = with_store("SELECT CAST(location_id AS BIGINT) AS location_id, location_text FROM l0")

INGEST_RESUME_AFTER_STOP_SQL = INGEST_END_TO_END_SQL

EXPORT_CLEANED_CSV_SQL = with_store(
    "SELECT file_id, CAST(rows_out AS BIGINT) AS rows_written FROM report WHERE status = 'loaded'"
)

REJECT_NAMELESS_CONTACTS_SQL = with_store(
    "SELECT line_id, file_id, line_no, phone_number, email_id, last_contacted FROM c_kept WHERE name IS NULL"
)

ASSIGN_SURROGATE_KEYS_SQL = with_store(
    f"""
, kept AS ({_dedupe("ch_in", ["messenger", "time", "sender", "text"])})
SELECT line_id, CAST(row_number() OVER (ORDER BY {_ARRIVAL}) AS BIGINT) AS message_id FROM kept
"""
)

RESOLVE_CONTACT_BY_IDENTIFIER_SQL = with_store(
    f"""
, newc AS ({_new_contacts("ch_in", "c0", "chat_messages")}),
found AS (SELECT name, min(contact_id) AS contact_id FROM c0 GROUP BY name)
SELECT s.line_id, s.sender, CAST(coalesce(f.contact_id, n.contact_id) AS BIGINT) AS contact_id,
       s.sender IS NOT NULL AND f.contact_id IS NULL AS created
FROM ch_in s LEFT JOIN found f ON s.sender = f.name LEFT JOIN newc n ON s.sender = n.name
"""
)

RESOLVE_CONTACT_BY_DETAILS_SQL = with_store(
    f"""
, named AS (SELECT * FROM s_in WHERE has_name),
newc AS ({_new_contacts("named", "c0", "sms_messages")}),
found AS (SELECT name, min(contact_id) AS contact_id FROM c0 GROUP BY name),
everyone AS (SELECT contact_id, phone_number, email_id FROM c0 UNION ALL SELECT contact_id, phone_number, email_id FROM newc)
SELECT s.line_id, s.name, CAST(coalesce(f.contact_id, n.contact_id) AS BIGINT) AS contact_id,
       e.phone_number AS contact_phone, e.email_id AS contact_email
FROM named s LEFT JOIN found f ON s.name = f.name LEFT JOIN newc n ON s.name = n.name
LEFT JOIN everyone e ON e.contact_id = coalesce(f.contact_id, n.contact_id)
"""
)

RESOLVE_LOCATION_SQL = with_store(
    f"""
, both_tables AS (
  SELECT 'sms_rows' AS source_table, 0 AS t, line_id, file_id, line_no, received_at, location FROM s_in
  UNION ALL SELECT 'call_rows', 1, line_id, file_id, line_no, received_at, location FROM cl_in
),
firsts AS (
  SELECT * FROM (SELECT location, t, received_at, file_id, line_no, line_id,
                        row_number() OVER (PARTITION BY location ORDER BY t, {_ARRIVAL}) AS rn
                 FROM both_tables WHERE location IS NOT NULL) WHERE rn = 1
),
newl AS (
  SELECT (SELECT coalesce(max(location_id), 0) FROM l0) + row_number() OVER (ORDER BY t, {_ARRIVAL}) AS location_id,
         location
  FROM firsts x WHERE NOT EXISTS (SELECT 1 FROM l0 p WHERE p.location_text = x.location)
),
found AS (SELECT location_text, min(location_id) AS location_id FROM l0 GROUP BY location_text)
SELECT b.source_table, b.line_id, b.location, CAST(coalesce(f.location_id, n.location_id) AS BIGINT) AS location_id
FROM both_tables b LEFT JOIN found f ON b.location = f.location_text LEFT JOIN newl n ON b.location = n.location
"""
)

HEADER_LAYOUTS_SQL = f"""
WITH f AS (
  SELECT {_LAYOUT} AS layout, byte_size, received_at FROM export_files
  WHERE coalesce(contains({_FNAME}, '.') AND lower(regexp_extract({_FNAME}, '\\.([^.]*)$', 1)) IN ('csv', 'xlsx'), false)
)
SELECT layout, CAST(count(*) AS BIGINT) AS files, CAST(sum(byte_size) AS BIGINT) AS bytes, {_ROUTE} AS target_table,
       min(received_at) AS first_received
FROM f GROUP BY layout
"""

_PROFILE_COLUMNS = {
    "chat_rows": ["messenger", "time", "sender", "text"],
    "sms_rows": ["sms_type", "time", "from_to", "text", "location", "name", "email_id"],
    "call_rows": ["call_type", "time", "from_to", "duration_sec", "location", "name", "email_id"],
    "keylog_rows": ["application", "time", "text", "package_id"],
    "contact_rows": ["name", "phone_number", "email_id", "last_contacted"],
    "app_rows": ["application_name", "package_name", "installed_date"],
    "location_rows": ["location_text"],
}

NULL_TOKEN_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, CAST(count(*) AS BIGINT) AS rows, "
    f"CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS null_cells, "
    f"CAST(count(*) FILTER (WHERE {c} IN ({_TOKENS})) AS BIGINT) AS token_cells, "
    f"CAST(count(*) FILTER (WHERE {c} NOT IN ({_TOKENS}) AND {clean(c)} <> {c}) AS BIGINT) AS padded_cells, "
    f"CAST(count(*) FILTER (WHERE {c} NOT IN ({_TOKENS}) AND {clean(c)} = '') AS BIGINT) AS blank_cells "
    f"FROM (SELECT DISTINCT * FROM {t})"
    for t, cols in _PROFILE_COLUMNS.items()
    for c in cols
)

_TIMED = [
    ("keylogs", "keylog_rows", "time"),
    ("sms_messages", "sms_rows", "time"),
    ("chat_messages", "chat_rows", "time"),
    ("contacts", "contact_rows", "last_contacted"),
    ("calls", "call_rows", "time"),
    ("installedapps", "app_rows", "installed_date"),
]

TIME_PARSE_FAILURES_SQL = with_store(
    "\n"
    + " UNION ALL ".join(
        f"""SELECT f.file_id, '{table}' AS target_table, CAST(count(r.c) + count(*) FILTER (WHERE r.file_id IS NOT NULL AND r.c IS NULL) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE r.file_id IS NOT NULL AND r.c IS NULL) AS BIGINT) AS missing,
       CAST(count(*) FILTER (WHERE r.c IS NOT NULL AND {parse_time('r.c')} IS NULL) AS BIGINT) AS unparsed,
       min(r.line_no) FILTER (WHERE r.c IS NOT NULL AND {parse_time('r.c')} IS NULL) AS first_bad
FROM loaded f LEFT JOIN (SELECT file_id, line_no, {clean(col)} AS c FROM (SELECT DISTINCT * FROM {rt})) r
  ON r.file_id = f.file_id
WHERE f.routed = '{table}' GROUP BY f.file_id"""
        for table, rt, col in _TIMED
    )
)

LATE_ROWS_REPORT_SQL = with_store(
    """
, t AS (
  SELECT f.file_id, f.received_at, r.time_dt FROM loaded f LEFT JOIN ch_res r ON r.file_id = f.file_id
  WHERE f.routed = 'chat_messages'
), e AS (
  SELECT file_id, received_at, time_dt,
         CASE WHEN time_dt IS NULL THEN NULL
              WHEN make_timestamp(year(received_at), month(time_dt), day(time_dt), hour(time_dt), minute(time_dt), 0) > received_at
              THEN make_timestamp(year(received_at) - 1, month(time_dt), day(time_dt), hour(time_dt), minute(time_dt), 0)
              ELSE make_timestamp(year(received_at), month(time_dt), day(time_dt), hour(time_dt), minute(time_dt), 0) END AS ev
  FROM t
)
SELECT file_id, CAST(count(ev) AS BIGINT) AS timed,
       CAST(count(*) FILTER (WHERE ev < received_at - INTERVAL 30 DAY) AS BIGINT) AS late, min(ev) AS oldest_event
FROM e GROUP BY file_id
"""
)

STREAM_DAILY_MESSAGE_COUNTS_SQL = with_store(
    "SELECT messenger, CAST(time_dt AS DATE) AS day, CAST(count(*) AS BIGINT) AS messages FROM chat_messages GROUP BY 1, 2"
)

SEARCH_CONTACTS_SQL = with_store(
    "SELECT CAST(row_number() OVER (ORDER BY name NULLS FIRST, contact_id) AS BIGINT) AS rank, "
    "CAST(contact_id AS BIGINT) AS contact_id, name, phone_number, email_id, last_contacted, last_contacted_dt FROM "
    "(SELECT * FROM contacts WHERE "
    + " OR ".join(
        f"coalesce(translate({c}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') LIKE '%555%', false)"
        for c in ["name", "phone_number", "email_id"]
    )
    + " ORDER BY name NULLS FIRST, contact_id LIMIT 50)"
)

_T = "coalesce(strftime(time_dt, '%b %d, %I:%M %p'), '')"
_HANDLE = "CASE WHEN phone_number IS NULL OR phone_number = '' THEN coalesce(email_id, '') ELSE phone_number END"
_LABELS = {
    "chat": ("chat_messages", "message_id", "coalesce(sender, '') || ': ' || coalesce(text, '')"),
    "call": ("calls", "call_id", f"coalesce(from_to, '') || ': ' || coalesce(call_type, '') || ' - ' || {_T}"),
    "keylog": ("keylogs", "keylog_id", f"coalesce(application, '') || ': ' || coalesce(text, '') || ' - ' || {_T}"),
    "contact": ("contacts", "contact_id", f"coalesce(name, '') || ': ' || {_HANDLE}"),
    "sms": ("sms_messages", "sms_id", f"coalesce(from_to, '') || ': ' || coalesce(text, '') || ' - ' || {_T}"),
    "app": ("installedapps", "package_id", "coalesce(application_name, '') || ': ' || coalesce(package_name, '')"),
}

SEARCH_RESULT_LABEL_SQL = with_store(
    "\n"
    + " UNION ALL ".join(
        f"SELECT '{kind}' AS kind, CAST({key} AS BIGINT) AS item_id, {label} AS label FROM {table}"
        for kind, (table, key, label) in _LABELS.items()
    )
)

INBOX_VIEW_SQL = CHAT_INBOX_SQL.replace(
    "SELECT CAST(row_number() OVER (ORDER BY time DESC NULLS LAST, name NULLS FIRST) AS BIGINT) AS rank, name, last_message, time FROM lines",
    "SELECT CAST(row_number() OVER (ORDER BY time DESC NULLS LAST, name NULLS FIRST) AS BIGINT) AS rank, "
    "coalesce(name, '') AS name, replace(upper(substring(coalesce(name, ''), 1, 1)), 'ẞ', 'SS') AS initial, "
    "substring(coalesce(last_message, ''), 1, 30) AS preview, "
    "CASE WHEN time IS NULL THEN 'Invalid Date' ELSE "
    "CAST(CASE WHEN hour(time) % 12 = 0 THEN 12 ELSE hour(time) % 12 END AS VARCHAR) || ':' || "
    "lpad(CAST(minute(time) AS VARCHAR), 2, '0') || ' ' || CASE WHEN hour(time) < 12 THEN 'AM' ELSE 'PM' END END AS clock "
    "FROM lines",
)

_SEARCH_ORDER = {
    "chat": ("time_dt DESC NULLS LAST, message_id", ["sender", "text"], "ok"),
    "call": ("time_dt DESC NULLS LAST, call_id", ["from_to", "call_type"], "ok"),
    "keylog": ("time_dt DESC NULLS LAST, keylog_id", ["application", "text"], "ok"),
    "contact": ("name NULLS FIRST, contact_id", ["name", "phone_number", "email_id"], "ok"),
    "sms": ("time_dt DESC NULLS LAST, sms_id", ["from_to", "text"], "ok"),
    "app": ("application_name NULLS FIRST, package_id", ["application_name", "package_name"], "ok"),
}


def _like_any(columns: list[str], term: str) -> str:
    pattern = ("%" + term.translate(str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")) + "%").replace(
        "'", "''"
    )
    return " OR ".join(
        f"coalesce(translate({c}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') LIKE '{pattern}', false)"
        for c in columns
    )


SEARCH_ALL_TABLES_SQL = with_store(
    "\n"
    + " UNION ALL ".join(
        f"SELECT * FROM (SELECT '{kind}' AS kind, CAST(row_number() OVER (ORDER BY {order}) AS BIGINT) AS rank, "
        f"CAST({_LABELS[kind][1]} AS BIGINT) AS item_id, {_LABELS[kind][2]} AS label FROM {_LABELS[kind][0]} "
        f"WHERE {_like_any(cols, term)} QUALIFY rank <= 50)"
        for kind, (order, cols, term) in _SEARCH_ORDER.items()
    )
)

BATCH_SEARCH_TERMS_SQL = with_store(
    "\n"
    + " UNION ALL ".join(
        f"SELECT * FROM (SELECT '{t.replace(chr(39), chr(39) * 2)}' AS term, "
        "CAST(row_number() OVER (ORDER BY time_dt DESC NULLS LAST, message_id) AS BIGINT) AS rank, "
        f"CAST(message_id AS BIGINT) AS message_id FROM chat_messages WHERE {_like_any(['sender', 'text'], t)} "
        "QUALIFY rank <= 50)"
        for t in ["ok", "lol", "50%", "cl_ck", "école", "a\\b"]
    )
)


_ROW_CELLS = {
    "contacts": ("contact_rows", ["name", "phone_number", "email_id", "last_contacted"]),
    "locations": ("location_rows", ["location_text"]),
    "installedapps": ("app_rows", ["application_name", "package_name", "installed_date"]),
    "keylogs": ("keylog_rows", ["application", "time", "text", "package_id"]),
    "sms_messages": ("sms_rows", ["sms_type", "time", "from_to", "text", "location", "name", "email_id"]),
    "chat_messages": ("chat_rows", ["messenger", "time", "sender", "text"]),
    "calls": ("call_rows", ["call_type", "time", "from_to", "duration_sec", "location", "name", "email_id"]),
}

REUPLOAD_DETECTION_SQL = with_store(
    ", lines AS ("
    + " UNION ALL ".join(
        f"SELECT '{t}' AS tbl, r.file_id, r.line_no, to_json(struct_pack({', '.join(f'{c} := r.{c}' for c in cols)})) AS cells "
        f"FROM (SELECT DISTINCT * FROM {rt}) r JOIN loaded f ON r.file_id = f.file_id AND f.routed = '{t}'"
        for t, (rt, cols) in _ROW_CELLS.items()
    )
    + """),
content AS (
  SELECT l.tbl, l.file_id, f.received_at, f.path,
         string_agg(CAST(l.line_no AS VARCHAR) || chr(1) || l.cells, chr(2) ORDER BY l.line_no, l.cells) AS body
  FROM lines l JOIN loaded f ON l.file_id = f.file_id GROUP BY l.tbl, l.file_id, f.received_at, f.path
),
ranked AS (
  SELECT *, first_value(file_id) OVER w AS original_file_id, first_value(path) OVER w AS original_path
  FROM content WINDOW w AS (PARTITION BY tbl, body ORDER BY received_at, file_id)
)
SELECT file_id, original_file_id, path = original_path AS same_path FROM ranked WHERE file_id <> original_file_id
"""
)

# DuckDB upper-cases 'ß' to 'ẞ'; full Unicode upper case, as the job uses, gives 'SS'.
NAME_INITIALS_SQL = with_store(
    """
SELECT CAST(contact_id AS BIGINT) AS contact_id,
       replace(upper(substring(coalesce(name, ''), 1, 1)), 'ẞ', 'SS') AS initial,
       replace(upper(array_to_string(list_transform(string_split(coalesce(name, ''), ' '), lambda p: substring(p, 1, 1)), '')), 'ẞ', 'SS')
         AS initials
FROM contacts
"""
)

CONTACT_TIMELINE_SQL = with_store(
    f"""
, t AS (
  SELECT 'sms' AS kind, sms_id AS item_id, time_dt AS time, from_to AS party, text AS detail, contact_id FROM sms_messages
  UNION ALL SELECT 'chat', message_id, time_dt, sender, text, contact_id FROM chat_messages
  UNION ALL SELECT 'call', call_id, time_dt, from_to, call_type, contact_id FROM calls
), who AS (
  SELECT contact_id FROM t WHERE contact_id IS NOT NULL GROUP BY contact_id ORDER BY count(*) DESC, contact_id LIMIT 1
)
SELECT {_rank('time DESC NULLS LAST, kind, item_id')}, kind, CAST(item_id AS BIGINT) AS item_id, time, party, detail
FROM t WHERE contact_id IN (SELECT contact_id FROM who)
"""
)

DEVICE_BATCH_SUMMARY_SQL = with_store(
    """
SELECT CASE WHEN len(string_split(f.path, '/')) >= 3 THEN string_split(f.path, '/')[-3] END AS batch,
       CASE WHEN len(string_split(f.path, '/')) >= 2 THEN string_split(f.path, '/')[-2] END AS device,
       CAST(count(*) AS BIGINT) AS files, CAST(sum(f.byte_size) AS BIGINT) AS bytes,
       CAST(count(*) FILTER (WHERE r.status = 'loaded') AS BIGINT) AS loaded_files,
       CAST(sum(r.rows_in) AS BIGINT) AS rows_in, CAST(sum(r.duplicates) AS BIGINT) AS duplicates,
       CAST(sum(r.rejected) AS BIGINT) AS rejected, CAST(sum(r.rows_out) AS BIGINT) AS rows_out
FROM export_files f LEFT JOIN report r ON f.file_id = r.file_id GROUP BY 1, 2
"""
)

# Jobs of :mod:`phonelake.plans.jobs` that have a reference statement above, by job name.
REFERENCE_QUERIES: tuple[str, ...] = tuple(
    sorted(name[: -len("_SQL")].lower() for name in list(globals()) if name.endswith("_SQL") and name.isupper())
)
