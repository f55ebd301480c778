"""What happened together on one device: places of chats, messages during calls, activity by every dimension.

A device is the folder that directly holds an export file. Events come from a repaired store, whose times are
in their real year (:func:`phonelake.plans.upkeep.repair_stored_events`).
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from phonelake.functions.display import direction
from phonelake.operators.running import running
from phonelake.plans.listings import OWNER
from phonelake.plans.store import Store

#: Calls of up to 2 ** LONG_CALL seconds are met by device alone; longer ones by a slice of its messages at a time.
LONG_CALL = 16
SLICES = 32
DIMENSIONS = ("channel", "day", "direction", "device")


def device_of(path: Column) -> Column:
    """The folder that directly holds a file; NULL for a bare name."""
    folder = F.regexp_extract(path, "([^/]*)/[^/]*$", 1)
    return F.when(path.contains("/"), folder)


def with_device(store: Store, files: DataFrame, table: str) -> DataFrame:
    """A stored table with its rows' origin and ``device``."""
    return store.provenance(table).join(files.select("file_id", device_of(F.col("path")).alias("device")), "file_id", "left")


def chat_places(store: Store, files: DataFrame) -> DataFrame:
    """message_id, location_id, place_time: the last place that the chat's device recorded before it.

    Places come from SMS and calls with a location. Of several at one time, calls go before SMS and higher ids
    before lower ones. One pass over each device's events in order of time carries the last place forward.
    """
    chats = with_device(store, files, "chat_messages").select(
        "device", F.col("time_dt").alias("time"), F.lit(2).alias("kind"), F.col("message_id").alias("id"), F.lit(None).cast("long").alias("location_id")
    )
    parts = [chats.where("time IS NOT NULL")]
    for kind, (table, key) in enumerate((("sms_messages", "sms_id"), ("calls", "call_id"))):
        rows = with_device(store, files, table).where("location_id IS NOT NULL AND time_dt IS NOT NULL")
        parts.append(rows.select("device", F.col("time_dt").alias("time"), F.lit(kind).alias("kind"), F.col(key).alias("id"), "location_id"))
    place = F.when(F.col("location_id").isNotNull(), F.struct("location_id", "time"))
    placed = running(reduce(DataFrame.unionByName, parts), ["device"], [F.col(c) for c in ("time", "kind", "id")], "place", place, "last")
    found = placed.where("kind = 2").select(F.col("id").alias("message_id"), "place.location_id", F.col("place.time").alias("place_time"))
    timeless = chats.where("time IS NULL").select(F.col("id").alias("message_id"), "location_id", F.col("time").alias("place_time"))
    return found.unionByName(timeless)


def _seconds(time: Column) -> Column:
    """Whole seconds of a zone-less time since 1970, as if it were UTC."""
    return F.datediff(time, F.lit("1970-01-01").cast("date")).cast("long") * 86400 + F.hour(time) * 3600 + F.minute(time) * 60 + F.second(time)


def call_level(duration: Column) -> Column:
    """The least even k for which a call is shorter than 2 ** k seconds.

    Messages are repeated for every level that occurs, so there are only half as many levels as lengths in bits.
    """
    bits = F.length(F.bin(duration))
    return (bits + bits % 2).cast("int")


def messages_during_calls(store: Store, files: DataFrame) -> DataFrame:
    """call_id, source_table, item_id, seconds_in: SMS and chats of a device while a call on it was running.

    A call of up to 2 ** k seconds, for an even k, touches at most two spans of that length, so calls and messages meet by device
    and span, for the lengths that calls have; exact times decide. The messages met are a fixed multiple of
    those found, however long a call is.
    """
    calls = with_device(store, files, "calls").where("duration > 0 AND time_dt IS NOT NULL").select(
        "call_id", F.coalesce("device", F.lit("")).alias("device"), _seconds(F.col("time_dt")).alias("begin"), F.least("duration", F.lit(1 << 40)).alias("duration")
    )
    calls = calls.withColumn("level", call_level(F.col("duration"))).checkpoint()
    levels = sorted(r[0] for r in calls.select("level").distinct().collect())
    messages = [
        with_device(store, files, table).where("time_dt IS NOT NULL").select(
            F.lit(table).alias("source_table"), F.col(key).alias("item_id"), F.coalesce("device", F.lit("")).alias("device"), _seconds(F.col("time_dt")).alias("at")
        )
        for table, key in (("sms_messages", "sms_id"), ("chat_messages", "message_id"))
    ]
    slice_ = F.when(F.col("level") > LONG_CALL, F.pmod(F.xxhash64("source_table", "item_id"), F.lit(SLICES))).otherwise(0)
    met = (
        messages[0].unionByName(messages[1])
        .withColumn("level", F.explode(F.array(*[F.lit(k) for k in levels]).cast("array<int>")))
        .withColumn("span", F.expr("shiftright(at, level)"))
        .withColumn("slice", slice_.cast("long"))
    )
    spans = F.sequence(F.expr("shiftright(begin, level)"), F.expr("shiftright(begin + duration - 1, level)"))
    slices = F.sequence(F.lit(0), F.when(F.col("level") > LONG_CALL, SLICES - 1).otherwise(0)).cast("array<long>")
    offered = calls.withColumn("span", F.explode(spans)).withColumn("slice", F.explode(slices))
    seconds = F.col("at") - F.col("begin")
    return (
        offered.join(met, ["device", "level", "span", "slice"])
        .where((seconds >= 0) & (seconds < F.col("duration")))
        .select("call_id", "source_table", "item_id", seconds.alias("seconds_in"))
    )


def activity_cube(store: Store, files: DataFrame) -> DataFrame:
    """Items and distinct contacts by channel, day, direction and device, with every subtotal.

    ``breakdown`` names the dimensions that a row is broken down by; the others are NULL in it. Events are
    first counted per contact and combination, so that only these counts are multiplied by the subtotals.
    """
    none = F.lit(None).cast("string")
    kinds = {
        "sms": ("sms_messages", direction(F.col("sms_type") == "sent")),
        "chat": ("chat_messages", direction(F.col("sender") == OWNER)),
        "call": ("calls", direction(F.col("call_type") == "outgoing")),
        "keylog": ("keylogs", none),
    }
    parts = []
    for channel, (table, way) in kinds.items():
        contact = F.lit(None).cast("long") if table == "keylogs" else F.col("contact_id")
        rows = with_device(store, files, table)
        parts.append(rows.select(F.lit(channel).alias("channel"), F.to_date("time_dt").alias("day"), way.alias("direction"), "device", contact.alias("contact_id")))
    counted = reduce(DataFrame.unionByName, parts).groupBy(*DIMENSIONS, "contact_id").agg(F.count(F.lit(1)).alias("items"))
    # The dimensions go into the cube under a flag each, so that a missing value differs from a total.
    boxed = counted.select(*[F.struct(c).alias(c) for c in DIMENSIONS], F.struct("contact_id").alias("contact"), "items")
    subsets = [[*kept, "contact"] for size in range(len(DIMENSIONS) + 1) for kept in combinations(DIMENSIONS, size)]
    per_contact = boxed.groupingSets(subsets, *DIMENSIONS, "contact").agg(F.sum("items").alias("items"))
    totals = per_contact.groupBy(*DIMENSIONS).agg(F.sum("items").alias("items"), F.count("contact.contact_id").alias("contacts"))
    named = F.concat_ws(",", *[F.when(F.col(c).isNotNull(), F.lit(c)) for c in DIMENSIONS])
    return totals.select(named.alias("breakdown"), *[F.col(f"{c}.{c}").alias(c) for c in DIMENSIONS], "items", "contacts")
