"""Repairs of a loaded store: events in their real year, one record per person, erasure of a person or a file.

Each function rewrites the tables it changes in one commit that replaces them, so readers see either
all of a repair or none. Ids of rows that stay never change. Replaced files stay on disk until
the store's owner removes them (:meth:`phonelake.plans.store.Store.replaced` lists them).
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from phonelake.plans.exports import write_cleaned_csv
from phonelake.plans.identity import identity_clusters
from phonelake.plans.ingest import contact_key, look_up, prepared_rows
from phonelake.plans.quality import event_time, reupload_detection
from phonelake.plans.store import Store
from phonelake.schemas import PRIMARY_KEY
from phonelake.sources.landing import Landing
from phonelake.sources.manifest import classify_files

EVENTS = ("sms_messages", "chat_messages", "calls", "keylogs")
#: Tables whose rows refer to a contact, and the name of their count per contact.
WITH_CONTACT = {"sms_messages": "sms_count", "chat_messages": "chat_count", "calls": "call_count"}
#: Most contacts merged into others that are sent to every task; with more, stored rows are shuffled to meet them.
SENT_CONTACTS = 1 << 20


def repair_stored_events(store: Store, landing: Landing) -> DataFrame:
    """Drop rows of files that repeat an earlier file and put every time in its real year.

    Returns source_table, item_id, file_id and event_time of the rows that stay. Running it again
    changes nothing.
    """
    copies = reupload_detection(landing).select("file_id").checkpoint()
    # One row per file that stays, sent to every task, so that stored rows are rewritten where they are read.
    arrivals = F.broadcast(landing.files.select("file_id", "received_at").join(copies, "file_id", "left_anti"))
    w, kept = store.begin("repair:events"), []
    for table in EVENTS:
        rows = store.provenance(table).join(arrivals, "file_id")
        placed = rows.withColumn("time_dt", event_time(F.col("time_dt"), F.col("received_at")))
        written = w.stage(table, placed, store.max_id(table))
        kept.append(
            written.select(
                F.lit(table).alias("source_table"),
                F.col(PRIMARY_KEY[table]).alias("item_id"),
                "file_id",
                F.col("time_dt").alias("event_time"),
            )
        )
    w.commit(replaces=EVENTS)
    return reduce(DataFrame.unionByName, kept)


def _values(column: str) -> F.Column:
    """Distinct non-empty values of a group in code-point order."""
    return F.sort_array(F.filter(F.collect_set(column), lambda x: x != ""))


def known_contacts(store: Store) -> DataFrame:
    """Contacts, with one more row for every name, number and address that merged contacts hold."""
    merged, rows = store.merged_contacts(), store.table("contacts").select("contact_id", "name", "phone_number", "email_id")
    for column, values in (("name", "other_names"), ("phone_number", "phone_numbers"), ("email_id", "email_ids")):
        rows = rows.unionByName(merged.select("contact_id", F.explode(values).alias(column)), allowMissingColumns=True)
    return rows


def merge_contacts(store: Store) -> DataFrame:
    """Make one contact of all that are the same person and point SMS, chats and calls to it.

    The contact with the lowest id of each cluster stays. Returns every merged contact with all names,
    phone numbers and email addresses of its cluster (kept in the store too) and its rows per table.
    """
    contacts, known = store.provenance("contacts"), known_contacts(store)
    clusters = identity_clusters(known).select("contact_id", "cluster_id").checkpoint()
    w = store.begin("merge:contacts")
    w.stage("contacts", contacts.join(clusters.where("contact_id = cluster_id"), "contact_id", "left_semi"), store.max_id("contacts"))

    heads = contacts.select(F.col("contact_id").alias("cluster_id"), F.col("name").alias("head"))
    members = known.join(clusters, "contact_id").join(heads, "cluster_id")
    details = members.groupBy("cluster_id").agg(
        F.first("head").alias("name"),
        _values("name").alias("names"),
        _values("phone_number").alias("phone_numbers"),
        _values("email_id").alias("email_ids"),
    )
    other = F.filter("names", lambda x: ~x.eqNullSafe(F.col("name")))
    merged = w.stage("_merged_contacts", details.withColumnRenamed("cluster_id", "contact_id").withColumn("other_names", other))

    gone = clusters.where("contact_id <> cluster_id")
    few = gone.count() <= SENT_CONTACTS
    for table, count in WITH_CONTACT.items():
        rows = store.provenance(table)
        met = rows.join(F.broadcast(gone), "contact_id", "left") if few else look_up(rows, gone, "contact_id")
        moved = met.withColumn("contact_id", F.coalesce("cluster_id", "contact_id"))
        written = w.stage(table, moved, store.max_id(table))
        counts = written.groupBy("contact_id").agg(F.count(F.lit(1)).alias(count))
        merged = merged.join(counts, "contact_id", "left").withColumn(count, F.coalesce(count, F.lit(0).cast("long")))
    w.commit(replaces=("contacts", "_merged_contacts", *WITH_CONTACT))
    return merged.select("contact_id", "name", "other_names", "phone_numbers", "email_ids", *WITH_CONTACT.values())


def erase_person(store: Store, name: str, export_root: str, stamp: str | None = None) -> DataFrame:
    """Erase every contact of the person called ``name`` and all their SMS, chats and calls.

    The person is every contact in a cluster that holds a contact of exactly this name. The cleaned
    CSV files that held erased rows are written anew under ``export_root`` without them; the earlier
    ones, which :func:`outdated_exports` lists, are the owner's to remove. ``stamp`` ends the names of the
    new ones (the time by default). Returns source_table and item_id of the erased rows.
    """
    stamp = stamp or f"erased_{dt.datetime.now():%Y%m%d_%H%M%S_%f}"
    contacts = known_contacts(store)
    clusters = identity_clusters(contacts).select("contact_id", "cluster_id")
    named = contacts.where(F.col("name") == F.lit(name)).select("contact_id")
    hit = clusters.join(named, "contact_id").select("cluster_id").distinct()
    person = clusters.join(hit, "cluster_id", "left_semi").select("contact_id").checkpoint()

    tables = ("contacts", *WITH_CONTACT)
    w, erased, touched = store.begin("erase:person"), [], {}
    for table in tables:
        gone = store.provenance(table).join(person, "contact_id", "left_semi").select(PRIMARY_KEY[table], "file_id").checkpoint()
        touched[table] = gone.select("file_id").distinct()
        erased.append(gone.select(F.lit(table).alias("source_table"), F.col(PRIMARY_KEY[table]).alias("item_id")))
        w.replace_rows(table, gone)
    w.stage("_merged_contacts", store.merged_contacts().join(person, "contact_id", "left_anti"))
    w.commit(replaces=("_merged_contacts", *tables))
    for table in tables:
        rows = store.provenance(table)
        files = store.report().where((F.col("status") == "loaded") & (F.col("target_table") == table)).select("file_id", "path")
        rows = rows.where(F.col("origin") == table) if table == "contacts" else rows
        write_cleaned_csv(rows, files.join(touched[table], "file_id", "left_semi"), table, export_root, stamp)
    return reduce(DataFrame.unionByName, erased)


def outdated_exports(spark: SparkSession, export_root: str) -> DataFrame:
    """Paths of cleaned CSV files that a later export of the same loaded file stands in for.

    After :func:`erase_person` these are the exports that still show the person.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(export_root)
    named = files.select(
        "path",
        "modificationTime",
        F.regexp_extract("path", "file_id=([0-9]+)", 1).alias("file_id"),
        F.regexp_extract("path", "^(.*)/[^/]*$", 1).alias("export"),
    )
    latest = named.groupBy("file_id").agg(F.max_by("export", F.struct("modificationTime", "export")).alias("latest"))
    return named.join(latest, "file_id").where("export <> latest").select("path")


def withdraw_file(store: Store, landing: Landing, file_id: int) -> DataFrame:
    """Undo the load of one SMS, chat or call file.

    Its rows go, and so do the contacts and locations that it created and nothing else refers to.
    A created contact that stays takes its phone number, email address and origin from the first row
    left that names it, as if the file had never come. The report keeps the file as ``withdrawn``,
    so later loads pass it over; :func:`withdrawn_exports` lists its cleaned CSV files.

    Returns source_table, item_id, change ('removed' or 'changed') and the phone_number and email_id
    that a changed contact has now. Withdrawing a file again, or one that stored nothing, changes nothing.
    """
    w, found = store.begin(f"withdraw:{file_id}"), []
    own, report = F.col("file_id") == file_id, store.report()
    for table in WITH_CONTACT:
        gone = store.provenance(table).where(own).select(PRIMARY_KEY[table]).checkpoint()
        w.replace_rows(table, gone)
        found.append(_listed(gone, table, "removed"))

    for table in ("contacts", "locations"):
        key = PRIMARY_KEY[table]
        made = store.provenance(table).where(own & F.col("origin").isin(*WITH_CONTACT)).checkpoint()
        heirs = _first_rows(store, landing, made.select(key), key, file_id)
        if table == "contacts":
            heirs = heirs.join(_contact_details(landing, heirs), [key, "origin"])
        heirs = heirs.checkpoint()
        same = [c for c in made.columns if c not in heirs.columns]
        left = made.select(key, *same).join(heirs, key).select(made.columns).checkpoint()
        w.replace_rows(table, made, left)
        found.append(_listed(made.join(left, key, "left_anti"), table, "removed"))
        if table == "contacts":
            before = made.select(key, F.struct("phone_number", "email_id").alias("before"))
            changed = left.join(before, key).where(~F.struct("phone_number", "email_id").eqNullSafe(F.col("before")))
            found.append(_listed(changed, table, "changed"))
    status = F.when(own, F.lit("withdrawn")).otherwise(F.col("status"))
    w.stage("_report", report.withColumn("status", status).withColumn("rows_out", F.when(own, F.lit(0)).otherwise(F.col("rows_out"))))
    w.commit(replaces=("_report", "contacts", "locations", *WITH_CONTACT))
    return reduce(DataFrame.unionByName, found)


def _listed(rows: DataFrame, table: str, change: str) -> DataFrame:
    now = [F.col(c) if change == "changed" else F.lit(None).cast("string").alias(c) for c in ("phone_number", "email_id")]
    return rows.select(F.lit(table).alias("source_table"), F.col(PRIMARY_KEY[table]).alias("item_id"), F.lit(change).alias("change"), *now)


def _first_rows(store: Store, landing: Landing, wanted: DataFrame, key: str, without: int) -> DataFrame:
    """Where each wanted contact or location is first referred to, in load order, outside one file."""
    arrivals, firsts = landing.files.select("file_id", "received_at"), []
    for at, table in enumerate(WITH_CONTACT):
        rows = store.provenance(table)
        if key in rows.columns:
            rows = rows.where(F.col("file_id") != without).join(wanted, key, "left_semi").join(arrivals, "file_id")
            place = F.struct(F.lit(at).alias("at"), "received_at", "file_id", "line_no", "line_id", F.lit(table).alias("origin"))
            firsts.append(rows.select(key, place.alias("first")))
    first = reduce(DataFrame.unionByName, firsts).groupBy(key).agg(F.min("first").alias("first"))
    return first.select(key, *[f"first.{c}" for c in ("file_id", "line_no", "line_id", "origin")])


def _contact_details(landing: Landing, firsts: DataFrame) -> DataFrame:
    """contact_id, origin, phone_number and email_id that a load gives contacts created by these rows."""
    parts = []
    for table in WITH_CONTACT:
        wanted = firsts.where(F.col("origin") == table).select("contact_id", "origin", "file_id", "line_id")
        files = classify_files(landing.files.join(wanted, "file_id", "left_semi"))
        rows = prepared_rows(landing, files, table, each_line_once=False)
        details = contact_key(table)[1]
        cells = rows.select("file_id", "line_id", *[details[c].alias(c) for c in ("phone_number", "email_id")])
        parts.append(cells.join(wanted, ["file_id", "line_id"]).drop("file_id", "line_id").dropDuplicates(["contact_id"]))
    return reduce(DataFrame.unionByName, parts)


def withdrawn_exports(store: Store, export_root: str) -> DataFrame:
    """Paths of the cleaned CSV files of withdrawn files, which are the owner's to remove."""
    files = store.spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(export_root)
    named = files.select("path", F.regexp_extract("path", "file_id=([0-9]+)", 1).cast("long").alias("file_id"))
    return named.join(store.report().where("status = 'withdrawn'"), "file_id", "left_semi").select("path")
