"""A copy of a store for tests and demonstrations that does not show who wrote what.

Ids, times, types and durations stay, so joins and counts give the same as in the store. Every
person gets one made-up name, wherever and however they were written; texts keep their length,
spaces and punctuation only.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from phonelake.plans.identity import identity_clusters
from phonelake.plans.ingest import look_up
from phonelake.plans.listings import OWNER
from phonelake.plans.store import Store
from phonelake.plans.upkeep import known_contacts
from phonelake.schemas import LOAD_ORDER, PRIMARY_KEY

#: The column of each event table that names the other person; keystrokes have none.
PARTY = {"sms_messages": "from_to", "chat_messages": "sender", "calls": "from_to", "keylogs": None}


def blanked(text: Column) -> Column:
    """Every letter as ``x`` and every decimal digit as ``9``, in any script; NULL stays NULL."""
    return F.regexp_replace(F.regexp_replace(text, r"\p{L}", "x"), r"\p{Nd}", "9")


def _person(name: Column) -> Column:
    """The person's made-up name; NULL and the owner stay."""
    made_up = F.concat(F.lit("person-"), F.coalesce("cluster_id", F.lit(0)).cast("string"))
    return F.when(name.isNull() | (name == OWNER), name).otherwise(made_up)


def mask_store(store: Store, root: str) -> DataFrame:
    """Write a masked copy of all seven tables as a new store under ``root``.

    Returns source_table, item_id, party and text of every SMS, chat, call and keystroke row as the
    copy holds them. Reports, quarantined rows and exports are not copied.
    """
    people = identity_clusters(known_contacts(store)).select("contact_id", "cluster_id").checkpoint()
    w, shown = Store(store.spark, root).begin("mask"), []
    for table in LOAD_ORDER:
        rows = store.provenance(table)
        if "contact_id" in rows.columns:
            rows = look_up(rows, people, "contact_id")
        party = PARTY.get(table)
        if party:
            rows = rows.withColumn(party, _person(F.col(party)))
        if "text" in rows.columns:
            rows = rows.withColumn("text", blanked(F.col("text")))
        if table == "contacts":
            rows = rows.withColumns({"name": _person(F.col("name")), **{c: blanked(F.col(c)) for c in ("phone_number", "email_id")}})
        if table == "locations":
            place = F.concat(F.lit("place-"), F.col("location_id").cast("string"))
            rows = rows.withColumn("location_text", F.when(F.col("location_text").isNotNull(), place))
        written = w.stage(table, rows, store.max_id(table))
        if table in PARTY:
            none = F.lit(None).cast("string")
            shown.append(
                written.select(
                    F.lit(table).alias("source_table"),
                    F.col(PRIMARY_KEY[table]).alias("item_id"),
                    (F.col(party) if party else none).alias("party"),
                    (F.col("text") if "text" in written.columns else none).alias("text"),
                )
            )
    w.commit()
    return reduce(DataFrame.unionByName, shown)
