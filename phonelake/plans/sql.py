"""The store in SQL: its tables by name, and threads and searches as functions in the FROM clause.

``open_sql(store)`` gives a session of its own in which ``SELECT * FROM sms_thread('Ann')`` and
``SELECT * FROM search_sms('lol')`` return the rows of the jobs of these names. Names and terms are
values, never part of the statement; pass foreign ones as named arguments::

    open_sql(store).sql("SELECT count(*) FROM chat_thread(:name)", args={"name": name})
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from phonelake.plans.listings import OWNER
from phonelake.plans.search import RESULT_CAP, SEARCHES
from phonelake.plans.store import Store
from phonelake.schemas import STORED

SEARCH_FUNCTIONS = {
    "search_chats": "chat_messages",
    "search_calls": "calls",
    "search_keylogs": "keylogs",
    "search_contacts": "contacts",
    "search_sms": "sms_messages",
    "search_apps": "installedapps",
}

_LETTERS = "'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'"


def _returns(table: str) -> str:
    return ", ".join(["rank BIGINT", *[f"{f.name} {f.dataType.simpleString()}" for f in STORED[table].fields]])


def _columns(table: str) -> str:
    return ", ".join(f.name for f in STORED[table].fields)


def _search(name: str, table: str) -> str:
    columns, order = SEARCHES[table]
    by = ", ".join(f"{c} {'DESC NULLS LAST' if way == 'desc' else 'ASC NULLS FIRST'}" for c, way in order)
    pattern = f"concat('%', replace(translate({name}.term, {_LETTERS}), r'\\', r'\\\\'), '%')"
    hit = " OR ".join(f"translate({c}, {_LETTERS}) LIKE {pattern}" for c in columns)
    return f"""CREATE OR REPLACE TEMPORARY FUNCTION {name}(term STRING) RETURNS TABLE ({_returns(table)}) RETURN
        SELECT row_number() OVER (ORDER BY {by}), {_columns(table)}
        FROM (SELECT * FROM {table} WHERE {name}.term <> '' AND ({hit}) ORDER BY {by} LIMIT {RESULT_CAP})"""


def _thread(name: str, table: str, rows: str, way: str) -> str:
    """A thread is ranked day by day, so that a long one is not ordered by a single task."""
    key = STORED[table].fields[0].name
    return f"""CREATE OR REPLACE TEMPORARY FUNCTION {name}(name STRING) RETURNS TABLE ({_returns(table)}) RETURN
        WITH picked AS (SELECT *, to_date(time_dt) AS day FROM {table} WHERE {rows}),
        days AS (SELECT day, sum(count(*)) OVER (ORDER BY day {way}) - count(*) AS ahead FROM picked GROUP BY day)
        SELECT ahead + row_number() OVER (PARTITION BY picked.day ORDER BY time_dt {way}, {key}), {_columns(table)}
        FROM picked JOIN days ON picked.day <=> days.day"""


def open_sql(store: Store) -> SparkSession:
    """A session of its own with the store's seven tables, both threads and all six searches."""
    session = store.spark.newSession()
    inside = Store(session, store.root)
    for table in STORED:
        inside.table(table).createOrReplaceTempView(table)
    for name, table in SEARCH_FUNCTIONS.items():
        session.sql(_search(name, table))
    session.sql(_thread("sms_thread", "sms_messages", "from_to = sms_thread.name", "DESC NULLS LAST"))
    session.sql(_thread("chat_thread", "chat_messages", f"sender IN (chat_thread.name, '{OWNER}')", "ASC NULLS FIRST"))
    return session
