"""Activity analytics over the stored facts: per contact, day, hour, type, place and app.

All of these are aggregations that Spark combines map-side before shuffling, so a hot
contact, app or day never reaches one task whole. The two sequence analyses (chat sessions
and SMS reply latency) first collapse rows to one per key and minute -- stored times have
minute precision -- so their windows see at most one row per minute of the time span per
key, however many messages a key has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from phonelake.plans.listings import OWNER


def _per_contact(df: DataFrame, count_name: str, seconds: bool = False) -> DataFrame:
    aggs = [F.count(F.lit(1)).alias(count_name), F.max("time_dt").alias(f"__last_{count_name}")]
    if seconds:
        aggs.append(F.sum("duration").alias("__seconds"))
    return df.where(F.col("contact_id").isNotNull()).groupBy("contact_id").agg(*aggs)


def contact_activity_summary(contacts: DataFrame, sms: DataFrame, chats: DataFrame, calls: DataFrame) -> DataFrame:
    """Per contact: sms_count, chat_count, call_count, call_seconds and last_activity."""
    out = (
        contacts.select("contact_id", "name")
        .join(_per_contact(sms, "sms_count"), "contact_id", "left")
        .join(_per_contact(chats, "chat_count"), "contact_id", "left")
        .join(_per_contact(calls, "call_count", seconds=True), "contact_id", "left")
    )
    zero = F.lit(0).cast("long")
    return out.select(
        "contact_id",
        "name",
        F.coalesce("sms_count", zero).alias("sms_count"),
        F.coalesce("chat_count", zero).alias("chat_count"),
        F.coalesce("call_count", zero).alias("call_count"),
        F.coalesce(F.col("__seconds").cast("long"), zero).alias("call_seconds"),
        F.greatest("__last_sms_count", "__last_chat_count", "__last_call_count").alias("last_activity"),
    )


def top_correspondents(summary: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` contacts with the most SMS, chats and calls; contacts with none are left out."""
    scored = summary.select(
        "contact_id", "name", (F.col("sms_count") + F.col("chat_count") + F.col("call_count")).alias("interactions")
    ).where(F.col("interactions") > 0)
    order = [F.col("interactions").desc(), F.col("contact_id").asc()]
    top = scored.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("long").alias("rank"), "*")


def _channels(sms: DataFrame, chats: DataFrame, calls: DataFrame) -> DataFrame:
    return (
        sms.select(F.lit("sms").alias("channel"), "time_dt", (F.col("sms_type") == "sent").alias("out"))
        .unionByName(chats.select(F.lit("chat").alias("channel"), "time_dt", (F.col("sender") == OWNER).alias("out")))
        .unionByName(
            calls.select(F.lit("call").alias("channel"), "time_dt", (F.col("call_type") == "outgoing").alias("out"))
        )
    )


def daily_message_volume(sms: DataFrame, chats: DataFrame, calls: DataFrame) -> DataFrame:
    """channel, day, items, outgoing per calendar day of time_dt (NULL day for NULL times)."""
    rows = _channels(sms, chats, calls)
    return rows.groupBy("channel", F.to_date("time_dt").alias("day")).agg(
        F.count(F.lit(1)).alias("items"),
        F.count(F.when(F.col("out"), 1)).alias("outgoing"),
    )


def hourly_activity_profile(sms: DataFrame, chats: DataFrame, calls: DataFrame, keylogs: DataFrame) -> DataFrame:
    """channel, hour, items, share of the channel's rows (NULL-hour rows in the total)."""
    rows = (
        sms.select(F.lit("sms").alias("channel"), "time_dt")
        .unionByName(chats.select(F.lit("chat").alias("channel"), "time_dt"))
        .unionByName(calls.select(F.lit("call").alias("channel"), "time_dt"))
        .unionByName(keylogs.select(F.lit("keylog").alias("channel"), "time_dt"))
    )
    counts = rows.groupBy("channel", F.hour("time_dt").cast("int").alias("hour")).agg(
        F.count(F.lit(1)).alias("items")
    )
    # At most 25 rows per channel reach this window.
    total = F.sum("items").over(Window.partitionBy("channel"))
    return counts.select("channel", "hour", "items", (F.col("items") / total).cast("double").alias("share"))


def call_stats_by_type(calls: DataFrame) -> DataFrame:
    return calls.groupBy("call_type").agg(
        F.count(F.lit(1)).alias("calls"),
        F.sum("duration").cast("long").alias("total_seconds"),
        F.avg("duration").cast("double").alias("avg_seconds"),
        F.max("duration").alias("max_seconds"),
        F.count(F.when(F.col("duration") == 0, 1)).alias("zero_calls"),
    )


def location_activity(locations: DataFrame, sms: DataFrame, calls: DataFrame) -> DataFrame:
    s = sms.where(F.col("location_id").isNotNull()).groupBy("location_id").agg(F.count(F.lit(1)).alias("sms_count"))
    c = calls.where(F.col("location_id").isNotNull()).groupBy("location_id").agg(
        F.count(F.lit(1)).alias("call_count")
    )
    used = s.join(c, "location_id", "full")
    zero = F.lit(0).cast("long")
    return used.join(locations.select("location_id", "location_text"), "location_id", "left").select(
        "location_id",
        "location_text",
        F.coalesce("sms_count", zero).alias("sms_count"),
        F.coalesce("call_count", zero).alias("call_count"),
    )


def sms_conversation_summary(sms: DataFrame) -> DataFrame:
    return (
        sms.where(F.col("from_to").isNotNull())
        .groupBy("from_to")
        .agg(
            F.count(F.when(F.col("sms_type") == "sent", 1)).alias("sent"),
            F.count(F.when(F.col("sms_type") == "received", 1)).alias("received"),
            F.count(F.when(~F.coalesce(F.col("sms_type").isin("sent", "received"), F.lit(False)), 1)).alias("other"),
            F.min("time_dt").alias("first_time"),
            F.max("time_dt").alias("last_time"),
        )
    )


def keylog_app_usage(keylogs: DataFrame, apps: DataFrame) -> DataFrame:
    usage = keylogs.groupBy("package_id").agg(
        F.count(F.lit(1)).alias("keylogs"),
        F.coalesce(F.sum(F.char_length("text")), F.lit(0)).cast("long").alias("characters"),
        F.count_distinct("application").alias("applications"),
    )
    names = apps.select("package_id", F.col("application_name").alias("app_name"))
    return usage.join(names, "package_id", "left").select(
        "package_id", "keylogs", "characters", "applications", "app_name"
    )


def messenger_breakdown(chats: DataFrame) -> DataFrame:
    return chats.groupBy("messenger").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_distinct("sender").alias("senders"),
        F.count(F.when(F.col("sender") == OWNER, 1)).alias("owner_messages"),
    )


def chat_sessions(chats: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """sender, session_no, start_time, end_time, messages; a silence over the gap splits sessions."""
    minutes = (
        chats.where(F.col("sender").isNotNull() & F.col("time_dt").isNotNull())
        .groupBy("sender", "time_dt")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    w = Window.partitionBy("sender").orderBy("time_dt")
    prev = F.lag("time_dt").over(w)
    starts = minutes.select(
        "sender",
        "time_dt",
        "n",
        F.when(prev.isNull() | (F.col("time_dt") > prev + F.make_dt_interval(mins=F.lit(gap_minutes))), 1)
        .otherwise(0)
        .alias("__start"),
    )
    numbered = starts.select(
        "sender", "time_dt", "n", F.sum("__start").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("session_no")
    )
    return numbered.groupBy("sender", F.col("session_no").cast("long").alias("session_no")).agg(
        F.min("time_dt").alias("start_time"),
        F.max("time_dt").alias("end_time"),
        F.sum("n").cast("long").alias("messages"),
    )


def sms_reply_latency(sms: DataFrame) -> DataFrame:
    """from_to, received, replied, avg_minutes: replies are the earliest later 'sent' SMS."""
    base = sms.where(F.col("from_to").isNotNull() & F.col("time_dt").isNotNull())
    received = (
        base.where(F.col("sms_type") == "received").groupBy("from_to", "time_dt").agg(F.count(F.lit(1)).alias("n"))
    )
    sent = base.where(F.col("sms_type") == "sent").select("from_to", "time_dt").distinct()
    # Per correspondent and minute: received rows first, so a reply in the same minute counts.
    events = received.select("from_to", "time_dt", F.lit(0).alias("kind"), "n").unionByName(
        sent.select("from_to", "time_dt", F.lit(1).alias("kind"), F.lit(0).cast("long").alias("n"))
    )
    # Read from the latest back, the next reply is a running minimum: one pass per correspondent.
    w = Window.partitionBy("from_to").orderBy(F.desc("time_dt"), F.desc("kind")).rowsBetween(Window.unboundedPreceding, 0)
    reply = F.min(F.when(F.col("kind") == 1, F.col("time_dt"))).over(w)
    paired = events.select("from_to", "time_dt", "kind", "n", reply.alias("reply")).where(F.col("kind") == 0)
    wait_ntz = F.timestamp_diff("SECOND", F.col("time_dt"), F.col("reply")) / 60.0
    return paired.groupBy("from_to").agg(
        F.sum("n").cast("long").alias("received"),
        F.sum(F.when(F.col("reply").isNotNull(), F.col("n")).otherwise(0)).cast("long").alias("replied"),
        (
            F.sum(F.when(F.col("reply").isNotNull(), wait_ntz * F.col("n")))
            / F.sum(F.when(F.col("reply").isNotNull(), F.col("n")))
        ).cast("double").alias("avg_minutes"),
    )


def approx_distinct_correspondents_per_day(sms: DataFrame, chats: DataFrame, rsd: float = 0.01) -> DataFrame:
    """day, estimate: HyperLogLog++ count of distinct correspondents per day (1% standard error)."""
    who = sms.select(F.col("from_to").alias("who"), "time_dt").unionByName(
        chats.select(F.col("sender").alias("who"), "time_dt")
    )
    return (
        who.where(F.col("who").isNotNull() & F.col("time_dt").isNotNull())
        .groupBy(F.to_date("time_dt").alias("day"))
        .agg(F.approx_count_distinct("who", rsd).cast("double").alias("estimate"))
    )


def approx_call_duration_quantiles(calls: DataFrame, accuracy: int = 10000) -> DataFrame:
    """call_type, calls, p50, p90, p99 from a mergeable quantile sketch (rank error 1/accuracy)."""
    q = F.percentile_approx("duration", [0.5, 0.9, 0.99], accuracy)
    out = calls.where(F.col("duration").isNotNull()).groupBy("call_type").agg(
        F.count(F.lit(1)).alias("calls"), q.alias("__q")
    )
    return out.select(
        "call_type",
        "calls",
        F.col("__q")[0].alias("p50"),
        F.col("__q")[1].alias("p90"),
        F.col("__q")[2].alias("p99"),
    )


def apply_key_marks(text: Column) -> Column:
    """The text that key marks leave: [ENTER] and [TAB] type a character, [BKSP] deletes the last one."""
    typed = F.replace(F.replace(text, F.lit("[ENTER]"), F.lit("\n")), F.lit("[TAB]"), F.lit("\t"))
    parts = F.split(typed, r"\[BKSP\]", -1)
    return F.aggregate(
        F.slice(parts, 2, F.greatest(F.size(parts) - 1, F.lit(0))),
        F.get(parts, 0),
        lambda kept, part: F.concat(F.substring(kept, F.lit(1), F.length(kept) - 1), part),
    )


def typed_text(logs: list[DataFrame]) -> DataFrame:
    """application, minute, entries, text: what was typed per application and minute.

    ``logs`` are read one after another, each with id, application, time, time_dt and text, in
    order of id. Rows that repeat an earlier one's application, time and text do not count.
    """
    rows = logs[0].select(F.lit(0).alias("log"), "id", "application", "time", "time_dt", "text")
    for n, log in enumerate(logs[1:], 1):
        rows = rows.unionByName(log.select(F.lit(n).alias("log"), "id", "application", "time", "time_dt", "text"))
    firsts = rows.groupBy("application", "time", "text").agg(F.min(F.struct("log", "id", "time_dt")).alias("first"))
    typed = firsts.select("application", F.col("first.time_dt").alias("minute"), "first", apply_key_marks(F.col("text")).alias("typed"))
    texts = F.array_sort(F.collect_list(F.when(F.col("typed").isNotNull(), F.struct("first.log", "first.id", "typed"))))
    return typed.groupBy("application", "minute").agg(F.count(F.lit(1)).alias("entries"), texts.alias("texts")).select(
        "application",
        "minute",
        "entries",
        F.when(F.size("texts") > 0, F.array_join(F.col("texts.typed"), "\n")).alias("text"),
    )
