"""Listings, inboxes and threads over the stored tables.

Every listing carries ``rank``, its 1-based position in the listing's order, computed by
:func:`phonelake.operators.keys.with_consecutive_ids` (range partitioning, no single-task
window), so the order can be checked from the rows alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from phonelake.operators.keys import with_consecutive_ids

OWNER = "You"


def ranked(df: DataFrame, order: list[Column], key: tuple[str, ...] = (), by: tuple[str, ...] = ()) -> DataFrame:
    """``df`` with ``rank`` first: 1-based position in ``order``.

    With a unique ``key`` and the other columns ``by`` that the order reads, only these are sorted and
    kept for numbering, and the positions are joined to the rows; their texts are never copied.
    """
    if not key:
        return with_consecutive_ids(df, order, "rank").select("rank", *df.columns)
    places = with_consecutive_ids(df.select(*key, *by), order, "rank").select(*key, "rank")
    return df.join(places, list(key)).select("rank", *df.columns)


def newest_first(time_col: str, key: str) -> list[Column]:
    return [F.col(time_col).desc_nulls_last(), F.col(key).asc()]


def latest_per_sender(chats: DataFrame, tie: list[Column] | None = None) -> DataFrame:
    """Each non-NULL sender's latest message: greatest time_dt (NULL lowest), then ``tie``.

    The filter on ``row_number() == 1`` lets Spark insert a partial group limit before the
    shuffle, so a sender with a huge share of messages sends one row per input partition.
    """
    tie = tie or [F.col("message_id").asc()]
    w = Window.partitionBy("sender").orderBy(F.col("time_dt").desc_nulls_last(), *tie)
    return (
        chats.where(F.col("sender").isNotNull())
        .select("sender", "text", "time_dt", "message_id", F.row_number().over(w).alias("__rn"))
        .where(F.col("__rn") == 1)
        .select(F.col("sender").alias("name"), F.col("text").alias("last_message"), F.col("time_dt").alias("time"))
    )


def inbox_lines(chats: DataFrame, tie: list[Column] | None = None) -> DataFrame:
    """Inbox lines without rank: one per sender, plus an all-NULL line if any sender is NULL."""
    lines = latest_per_sender(chats, tie)
    null_line = (
        chats.where(F.col("sender").isNull())
        .limit(1)
        .select(
            F.lit(None).cast("string").alias("name"),
            F.lit(None).cast("string").alias("last_message"),
            F.lit(None).cast("timestamp_ntz").alias("time"),
        )
    )
    return lines.unionByName(null_line)


def chat_inbox(chats: DataFrame, tie: list[Column] | None = None) -> DataFrame:
    """rank, name, last_message, time: newest line first, then name (NULL first)."""
    return ranked(inbox_lines(chats, tie), [F.col("time").desc_nulls_last(), F.col("name").asc_nulls_first()])


def list_calls(calls: DataFrame) -> DataFrame:
    rows = calls.select("call_id", "from_to", "call_type", F.col("time_dt").alias("time"), "duration")
    return ranked(rows, newest_first("time", "call_id"), ("call_id",), ("time",)).drop("call_id")


def list_keylogs(keylogs: DataFrame) -> DataFrame:
    return ranked(keylogs, newest_first("time_dt", "keylog_id"), ("keylog_id",), ("time_dt",))


def list_contacts(contacts: DataFrame) -> DataFrame:
    return ranked(contacts, [F.col("name").asc_nulls_first(), F.col("contact_id").asc()])


def list_sms(sms: DataFrame) -> DataFrame:
    rows = sms.select("sms_id", "from_to", "text", F.col("time_dt").alias("time"))
    return ranked(rows, newest_first("time", "sms_id"), ("sms_id",), ("time",)).drop("sms_id")


def list_installed_apps(apps: DataFrame) -> DataFrame:
    return ranked(apps, [F.col("application_name").asc_nulls_first(), F.col("package_id").asc()])


def busiest(df: DataFrame, col: str, exclude: tuple[str, ...] = ()) -> str | None:
    """The non-NULL value of ``col`` with the most rows, ties to the smallest; one value."""
    counts = df.where(F.col(col).isNotNull() & ~F.col(col).isin(*exclude) if exclude else F.col(col).isNotNull())
    top = counts.groupBy(col).count().orderBy(F.col("count").desc(), F.col(col).asc()).first()
    return None if top is None else top[0]


def chat_thread(chats: DataFrame, name: str | None = None) -> DataFrame:
    """Messages from ``name`` and every message from the owner, oldest first.

    Chats record no recipient, so every owner message belongs to every thread. ``name``
    defaults to the busiest sender other than the owner.
    """
    if name is None:
        name = busiest(chats, "sender", (OWNER,))
    rows = chats.where(F.col("sender").isin(*([OWNER] if name is None else [name, OWNER])))
    return ranked(rows, [F.col("time_dt").asc_nulls_first(), F.col("message_id").asc()], ("message_id",), ("time_dt",))


def sms_thread(sms: DataFrame, name: str | None = None) -> DataFrame:
    """SMS whose from_to equals ``name`` exactly, newest first; defaults to the busiest."""
    if name is None:
        name = busiest(sms, "from_to")
    rows = sms.where(F.col("from_to") == F.lit(name))
    return ranked(rows, newest_first("time_dt", "sms_id"), ("sms_id",), ("time_dt",))


def all_sms_threads(sms: DataFrame) -> DataFrame:
    """Every SMS with its position in its correspondent's newest-first thread.

    Ranks come from one global sort by (from_to, time_dt desc, sms_id) -- range partitions
    split a very large thread across tasks -- minus the rank of the thread's first SMS.
    """
    rows = sms.where(F.col("from_to").isNotNull()).select("sms_id", "from_to", "time_dt")
    g = with_consecutive_ids(
        rows, [F.col("from_to").asc(), F.col("time_dt").desc_nulls_last(), F.col("sms_id").asc()], "__g"
    )
    threads = g.groupBy("from_to").agg(F.min("__g").alias("__first"), F.count(F.lit(1)).alias("thread_size"))
    return g.join(threads, "from_to").select(
        "sms_id",
        "from_to",
        (F.col("__g") - F.col("__first") + 1).alias("thread_rank"),
        "thread_size",
        "time_dt",
    )


def item_order() -> list[Column]:
    return [F.col("time").desc_nulls_last(), F.col("kind").asc(), F.col("item_id").asc()]


def unified_timeline(sms: DataFrame, chats: DataFrame, calls: DataFrame, keylogs: DataFrame) -> DataFrame:
    """SMS, chats, calls and keylogs in one newest-first list: kind, item_id, time, party, detail."""
    parts = [
        sms.select(F.lit("sms").alias("kind"), F.col("sms_id").alias("item_id"), F.col("time_dt").alias("time"),
                   F.col("from_to").alias("party"), F.col("text").alias("detail")),
        chats.select(F.lit("chat").alias("kind"), F.col("message_id").alias("item_id"), F.col("time_dt").alias("time"),
                     F.col("sender").alias("party"), F.col("text").alias("detail")),
        calls.select(F.lit("call").alias("kind"), F.col("call_id").alias("item_id"), F.col("time_dt").alias("time"),
                     F.col("from_to").alias("party"), F.col("call_type").alias("detail")),
        keylogs.select(F.lit("keylog").alias("kind"), F.col("keylog_id").alias("item_id"),
                       F.col("time_dt").alias("time"), F.col("application").alias("party"),
                       F.col("text").alias("detail")),
    ]
    rows = parts[0].unionByName(parts[1]).unionByName(parts[2]).unionByName(parts[3])
    return ranked(rows, item_order(), ("kind", "item_id"), ("time",))


def contact_timeline(sms: DataFrame, chats: DataFrame, calls: DataFrame, contact_id: int | None = None) -> DataFrame:
    """One contact's SMS, chats and calls, newest first, found through the resolved contact_id.

    Unlike a thread on raw text, this gathers every spelling of a correspondent that resolved
    to the same contact. ``contact_id`` defaults to the contact with the most such rows, ties
    to the lowest id. Columns as the unified timeline.
    """
    parts = [
        sms.select(F.lit("sms").alias("kind"), F.col("sms_id").alias("item_id"), F.col("time_dt").alias("time"),
                   F.col("from_to").alias("party"), F.col("text").alias("detail"), "contact_id"),
        chats.select(F.lit("chat").alias("kind"), F.col("message_id").alias("item_id"),
                     F.col("time_dt").alias("time"), F.col("sender").alias("party"), F.col("text").alias("detail"),
                     "contact_id"),
        calls.select(F.lit("call").alias("kind"), F.col("call_id").alias("item_id"), F.col("time_dt").alias("time"),
                     F.col("from_to").alias("party"), F.col("call_type").alias("detail"), "contact_id"),
    ]
    rows = parts[0].unionByName(parts[1]).unionByName(parts[2])
    if contact_id is None:
        top = (
            rows.where(F.col("contact_id").isNotNull())
            .groupBy("contact_id")
            .count()
            .orderBy(F.col("count").desc(), F.col("contact_id").asc())
            .first()
        )
        contact_id = None if top is None else top[0]
    picked = rows.where(F.col("contact_id") == F.lit(contact_id)).drop("contact_id")
    return ranked(picked, item_order(), ("kind", "item_id"), ("time",))
