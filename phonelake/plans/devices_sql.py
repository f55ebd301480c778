"""Reference SQL (DuckDB dialect) for the questions about one device's events."""

from __future__ import annotations

from phonelake.plans.reference_sql import REUPLOAD_DETECTION_SQL

# The statement that finds re-sent files becomes one more named table of the rebuilt store.
_REPAIRED = REUPLOAD_DETECTION_SQL.rsplit("SELECT file_id, original_file_id", 1)[0] + """, copies AS (
  SELECT file_id FROM ranked WHERE file_id <> original_file_id
), arrived AS (
  SELECT file_id, received_at, regexp_extract(path, '([^/]*)/[^/]*$', 1) AS device FROM export_files WHERE file_id NOT IN (FROM copies)
), stored AS (
  SELECT 'sms_messages' AS source_table, sms_id AS item_id, file_id, time_dt, location_id, contact_id, NULL AS duration,
         CASE WHEN sms_type = 'sent' THEN 'outgoing' ELSE 'incoming' END AS direction FROM sms_messages
  UNION ALL SELECT 'chat_messages', message_id, file_id, time_dt, NULL, contact_id, NULL,
         CASE WHEN sender = 'You' THEN 'outgoing' ELSE 'incoming' END FROM chat_messages
  UNION ALL SELECT 'calls', call_id, file_id, time_dt, location_id, contact_id, duration,
         CASE WHEN call_type = 'outgoing' THEN 'outgoing' ELSE 'incoming' END FROM calls
  UNION ALL SELECT 'keylogs', keylog_id, file_id, time_dt, NULL, NULL, NULL, NULL FROM keylogs
), dated AS (
  SELECT s.*, device, received_at,
         make_timestamp(year(received_at), month(time_dt), day(time_dt), hour(time_dt), minute(time_dt), 0) AS this_year,
         make_timestamp(year(received_at) - 1, month(time_dt), day(time_dt), hour(time_dt), minute(time_dt), 0) AS last_year
  FROM stored s JOIN arrived USING (file_id)
), events AS (
  SELECT *, CASE WHEN this_year > received_at THEN last_year ELSE this_year END AS event_time FROM dated
)
"""

CHAT_PLACES_SQL = (
    _REPAIRED
    + """
, places AS (SELECT *, row_number() OVER (PARTITION BY device, event_time ORDER BY source_table, item_id DESC) AS n
             FROM events WHERE source_table IN ('calls', 'sms_messages') AND location_id IS NOT NULL AND event_time IS NOT NULL)
SELECT CAST(c.item_id AS BIGINT) AS message_id, CAST(p.location_id AS BIGINT) AS location_id, p.event_time AS place_time
FROM (FROM events WHERE source_table = 'chat_messages') c
ASOF LEFT JOIN (FROM places WHERE n = 1) p ON c.device = p.device AND c.event_time >= p.event_time
"""
)

MESSAGES_DURING_CALLS_SQL = (
    _REPAIRED
    + """
SELECT CAST(c.item_id AS BIGINT) AS call_id, m.source_table, CAST(m.item_id AS BIGINT) AS item_id,
       CAST(epoch(m.event_time) - epoch(c.event_time) AS BIGINT) AS seconds_in
FROM events c JOIN events m ON c.device = m.device AND m.event_time >= c.event_time AND epoch(m.event_time) - epoch(c.event_time) < c.duration
WHERE c.source_table = 'calls' AND c.duration > 0 AND m.source_table IN ('sms_messages', 'chat_messages')
"""
)

ACTIVITY_CUBE_SQL = (
    _REPAIRED
    + """
SELECT concat_ws(',', CASE WHEN grouping(channel) = 0 THEN 'channel' END, CASE WHEN grouping(day) = 0 THEN 'day' END,
                 CASE WHEN grouping(direction) = 0 THEN 'direction' END, CASE WHEN grouping(device) = 0 THEN 'device' END) AS breakdown,
       channel, day, direction, device, CAST(count(*) AS BIGINT) AS items, CAST(count(DISTINCT contact_id) AS BIGINT) AS contacts
FROM (SELECT CASE source_table WHEN 'sms_messages' THEN 'sms' WHEN 'chat_messages' THEN 'chat' WHEN 'calls' THEN 'call' ELSE 'keylog' END AS channel,
             CAST(event_time AS DATE) AS day, direction, device, contact_id FROM events)
GROUP BY CUBE (channel, day, direction, device)
"""
)
