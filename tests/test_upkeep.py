"""Stores shared by streams and batch loads, appended keys, and repairs. All rows are made up."""

import datetime as dt
import re

from pyspark.sql import functions as F

from phonelake.plans import masking, rowjobs, upkeep
from phonelake.plans.exports import export_committed, exported_counts
from phonelake.plans.ingest import ingest
from phonelake.plans.store import Store, StepWriter
from phonelake.schemas import STORED
from phonelake.streaming.chats import ChatBatchLoader
from tests.landing_builder import CHAT_HEADER, EXAMPLE_CHATS, at, build_landing

CONTACTS = ["Name", "Phone Number", "Email Id", "Last Contacted"]
SMS = ["SMS Type", "Time", "From To", "Text", "Location"]


def texts(store):
    return sorted(r.text for r in Store(store.spark, store.root).table("chat_messages").collect())


def test_streams_and_batch_loads_share_a_store(spark, scratch):
    more = [("AppC", "Jan 9, 1:00 AM", "Dee", "new"), ("AppC", "Jan 9, 1:00 AM", "Ann", "again")]
    landing = build_landing(
        spark,
        [
            (1, "l/b/d/chats.csv", CHAT_HEADER, at(10), "chat_rows", EXAMPLE_CHATS),
            (2, "l/b/d/more.csv", CHAT_HEADER, at(11), "chat_rows", more),
        ],
    )
    store, rows = Store(spark, f"{scratch}/store"), landing.raw("chat_rows")
    ChatBatchLoader(landing.files, store, stream="one")(rows.where("file_id = 1 AND line_no <= 4"), 0)
    assert len(texts(store)) == 3
    # A second stream starts again at epoch 0 and the first file.
    ChatBatchLoader(landing.files, store, stream="two")(rows.where("file_id = 1 AND line_no <= 5"), 0)
    assert len(texts(store)) == 4
    report = {r.file_id: (r.rows_in, r.duplicates, r.rows_out) for r in ingest(landing, store).collect()}
    assert report == {1: (7, 1, 6), 2: (2, 0, 2)}
    assert texts(store) == ["again", "first", "hello", "hi Ann", "leap day", "new", "no sender", "second"]
    ChatBatchLoader(landing.files, store, stream="three")(rows, 0)
    assert len(texts(store)) == 8
    export_committed(store, f"{scratch}/csv")
    assert {r.file_id: r.rows_written for r in exported_counts(spark, f"{scratch}/csv").collect()} == {1: 6, 2: 2}


def people(spark):
    return build_landing(
        spark,
        [
            (1, "l/b/d/contacts.csv", CONTACTS, at(1), "contact_rows",
             [("Ann", "+49 30 5550100", None, None), ("Anna", "030 4930 5550100", "a@x", None), ("Bo", "1", "b@x", None)]),
            (2, "l/b/d/chats.csv", CHAT_HEADER, at(3), "chat_rows",
             [("A", "Jan 2, 1:00 PM", "Anna", "x"), ("A", "Dec 30, 1:00 PM", "Zed", "y"), ("A", "soon", None, "z")]),
            (3, "l/b/d/chats.csv", CHAT_HEADER, at(4), "chat_rows",
             [("A", "Jan 2, 1:00 PM", "Anna", "x"), ("A", "Dec 30, 1:00 PM", "Zed", "y"), ("A", "soon", None, "z")]),
            (4, "l/b/d/sms.csv", SMS, at(3), "sms_rows", [("sent", "Jan 2, 1:00 PM", "Ann", "hi", "Home"), ("sent", None, "Bo", "yo", None)]),
        ],
    )


def test_resolved_keys_are_appended_once(spark, scratch):
    landing, store = people(spark), Store(spark, f"{scratch}/store")
    ingest(landing, store, tables=("contacts",))
    for _ in range(2):
        found = rowjobs.resolve_contact_by_identifier(landing, store).collect()
        assert {(r.sender, r.contact_id, r.created) for r in found} == {("Anna", 2, False), ("Zed", 4, True), (None, None, False)}
        assert len(found) == 6 and store.table("contacts").count() == 4
        places = rowjobs.resolve_location(landing, store).collect()
        assert {(r.location, r.location_id) for r in places} == {("Home", 1), (None, None)}
        assert store.table("locations").count() == 1


def test_events_are_repaired_once(spark, scratch):
    landing, store = people(spark), Store(spark, f"{scratch}/store")
    ingest(landing, store)
    branch = store.branch(f"{scratch}/branch")
    for _ in range(2):
        kept = {(r.source_table, r.item_id): (r.file_id, r.event_time) for r in upkeep.repair_stored_events(branch, landing).collect()}
        assert kept == {
            ("chat_messages", 1): (2, dt.datetime(2024, 1, 2, 13)),
            ("chat_messages", 2): (2, dt.datetime(2023, 12, 30, 13)),
            ("chat_messages", 3): (2, None),
            ("sms_messages", 1): (4, dt.datetime(2024, 1, 2, 13)),
            ("sms_messages", 2): (4, None),
        }
        assert branch.table("chat_messages").count() == 3
    assert store.table("chat_messages").count() == 6 and branch.replaced()


def test_contacts_are_merged(spark, scratch):
    store = Store(spark, f"{scratch}/store")
    ingest(people(spark), store)
    merged, again = ({r.contact_id: tuple(r)[1:] for r in upkeep.merge_contacts(store).collect()} for _ in range(2))
    assert merged == again == {
        1: ("Ann", ["Anna"], ["+49 30 5550100", "030 4930 5550100"], ["a@x"], 1, 2, 0),
        3: ("Bo", [], ["1"], ["b@x"], 1, 0, 0),
        4: ("Zed", [], ["Zed"], ["Zed"], 0, 2, 0),
    }
    assert {r.contact_id for r in store.table("contacts").collect()} == {1, 3, 4}
    assert {r.contact_id for r in store.table("chat_messages").collect()} == {1, 4, None}
    # A name that was merged away still finds the person.
    assert upkeep.erase_person(store, "Anna", f"{scratch}/csv").count() == 4
    assert {r.contact_id for r in store.merged_contacts().collect()} == {3, 4}


def shuffled_tables(monkeypatch):
    """Collects the stored tables whose rows are shuffled before they are written."""
    found, stage = set(), StepWriter.stage

    def watched(writer, table, df, *rest):
        joins = re.findall(r"\w+Join\b", df._jdf.queryExecution().sparkPlan().toString())
        if joins and joins[0] != "BroadcastHashJoin":
            found.add(table)
        return stage(writer, table, df, *rest)

    monkeypatch.setattr(StepWriter, "stage", watched)
    return found


def test_many_merged_contacts_are_met_by_a_shuffle(spark, scratch, monkeypatch):
    store = Store(spark, f"{scratch}/store")
    ingest(people(spark), store)
    sent = upkeep.merge_contacts(store.branch(f"{scratch}/sent"))
    monkeypatch.setattr(upkeep, "SENT_CONTACTS", -1)
    met = upkeep.merge_contacts(store.branch(f"{scratch}/met"))
    assert sorted(map(str, sent.collect())) == sorted(map(str, met.collect()))


def test_a_person_is_erased(spark, scratch):
    store = Store(spark, f"{scratch}/store")
    ingest(people(spark), store)
    gone = {tuple(r) for r in upkeep.erase_person(store, "Ann", f"{scratch}/csv").collect()}
    assert gone == {("contacts", 1), ("contacts", 2), ("sms_messages", 1), ("chat_messages", 1), ("chat_messages", 4)}
    assert {r.sender for r in store.table("chat_messages").collect()} == {"Zed", None}
    exported = spark.read.text(f"{scratch}/csv", recursiveFileLookup=True)
    assert exported.where(F.col("value").contains("Ann")).count() == 0 < exported.where(F.col("value").contains("Zed")).count()
    assert upkeep.erase_person(store, "Ann", f"{scratch}/csv2").count() == 0


def test_only_listed_files_still_show_an_erased_person(spark, scratch):
    store, csv = Store(spark, f"{scratch}/store"), f"{scratch}/csv"
    ingest(people(spark), store, export_root=csv)

    def showing(name):
        lines = spark.read.text(csv, recursiveFileLookup=True).select("value", F.col("_metadata.file_path").alias("path"))
        return {r.path.split("/csv/")[1] for r in lines.where(F.col("value").contains(name)).collect()}

    def outdated():
        return {r.path.split("/csv/")[1] for r in upkeep.outdated_exports(spark, csv).collect()}

    before = showing("Ann")
    assert before and not outdated()
    upkeep.erase_person(store, "Ann", csv)
    assert before <= outdated() and showing("Ann") == before
    assert not [r for t in ("contacts", *upkeep.WITH_CONTACT) for r in store.provenance(t).collect() if "Ann" in str(r)]
    assert not set(store.replaced()) & {p for t in STORED for p in store.batches(t)}

    first = outdated()
    upkeep.erase_person(store, "Bo", csv)
    assert {p.split("file_id=")[1][0] for p in outdated() - first} == {"1", "4"}  # no other file named Bo
    assert showing("Bo") <= outdated()


def contents(store):
    """The stored rows without their ids: events with the names and places that they refer to."""
    people = {r.contact_id: tuple(r)[1:5] for r in store.table("contacts").collect()}
    places = {r.location_id: r.location_text for r in store.table("locations").collect()}
    found = [("contact", *p) for p in people.values()] + [("place", p) for p in places.values()]
    for table in upkeep.WITH_CONTACT:
        for r in store.table(table).collect():
            row = r.asDict()
            ids = people.get(row.pop("contact_id")), places.get(row.pop("location_id", None))
            found.append((table, *list(row.values())[1:], *ids))
    return sorted(map(str, found))


def test_a_withdrawn_file_leaves_no_trace(spark, scratch):
    named = [*SMS, "Name", "Email Id"]
    files = [
        (1, "l/b/d/contacts.csv", CONTACTS, at(1), "contact_rows", [("Ann", "1", None, None)]),
        (2, "l/b/d/wrong.csv", named, at(2), "sms_rows",
         [("sent", None, "77", "a", "Home", "Bo", "b@wrong"), ("sent", None, "78", "b", "Moon", "Cy", None), ("sent", None, "1", "c", None, "Ann", None),
          ("sent", None, "79", "d", "Park", "Dee", "d@wrong"), ("sent", None, "5", "e", None, "Eve", "e@x")]),
        (3, "l/b/d/sms.csv", named, at(3), "sms_rows",
         [("sent", None, "80", "f", "Home", "Bo", "b@x"), ("sent", None, "81", "g", "Home", "Bo", None), ("sent", None, "5", "h", None, "Eve", "e@x")]),
        (4, "l/b/d/chats.csv", CHAT_HEADER, at(1), "chat_rows", [("A", None, "Dee", "i"), ("A", None, "Bo", "j")]),
        (5, "l/b/d/calls.csv", ["Call Type", "Time", "From To", "Duration (Sec)", "Location"], at(1), "call_rows", [("in", None, "Dee", "5", "Park")]),
    ]
    landing, store, other = build_landing(spark, files), Store(spark, f"{scratch}/store"), Store(spark, f"{scratch}/other")
    ingest(landing, store, export_root=f"{scratch}/csv")
    ingest(landing.restrict(landing.files.where("file_id <> 2")), other)
    names = {r.contact_id: r.name for r in store.table("contacts").collect()}
    changes = upkeep.withdraw_file(store, landing, 2).collect()
    assert {(names[r.item_id], *r[2:]) for r in changes if r.source_table == "contacts"} == {
        ("Cy", "removed", None, None),
        ("Bo", "changed", "80", "b@x"),
        ("Dee", "changed", "Dee", "Dee"),
    }
    assert sorted(r.source_table for r in changes if r.source_table != "contacts") == ["locations", *["sms_messages"] * 5]
    assert contents(store) == contents(other)
    origins = [{(r.name, r.origin, r.line_id) for r in s.provenance("contacts").collect()} for s in (store, other)]
    assert origins[0] == origins[1]
    exports = upkeep.withdrawn_exports(store, f"{scratch}/csv").collect()
    assert exports and all("wrong_cleaned" in r.path for r in exports)
    assert upkeep.withdraw_file(store, landing, 2).count() == 0
    ingest(landing, store)
    assert contents(store) == contents(other)


def test_only_touched_batches_are_written_anew(spark, scratch):
    landing, store = people(spark), Store(spark, f"{scratch}/store")
    for k in (2, 3):
        ingest(landing.restrict(landing.files.where(F.col("file_id") == k)), store)
    first, second = store.batches("chat_messages")
    assert upkeep.withdraw_file(store, landing, 3).count() == 3
    assert store.batches("chat_messages")[0] == first and second in store.replaced()


def test_masked_copies_show_nobody(spark, scratch):
    store = Store(spark, f"{scratch}/store")
    ingest(people(spark), store)
    shown = {(r.source_table, r.item_id): (r.party, r.text) for r in masking.mask_store(store, f"{scratch}/masked").collect()}
    assert shown == {
        ("sms_messages", 1): ("person-1", "xx"),
        ("sms_messages", 2): ("person-3", "xx"),
        **{("chat_messages", k): (party, "x") for k, party in enumerate(["person-1", "person-4", None] * 2, 1)},
    }
    copy = Store(spark, f"{scratch}/masked")
    assert {(r.contact_id, r.name) for r in copy.table("contacts").collect()} == {(1, "person-1"), (2, "person-1"), (3, "person-3"), (4, "person-4")}
    assert [r.location_text for r in copy.table("locations").collect()] == ["place-1"]
    everything = " ".join(str(r) for t in STORED for r in copy.provenance(t).collect())
    assert not [word for word in ("Ann", "Bo", "Zed", "5550100", "a@x", "Home") if word in everything]
    odd = spark.createDataFrame([("Añb 1٣𝒜—ß",), (None,)], "t string").select(masking.blanked(F.col("t"))).collect()
    assert [r[0] for r in odd] == ["xxx 99x—x", None]
