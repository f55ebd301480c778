"""The batch load on small made-up landings: ids, lookups, report, resume and increments."""

import datetime as dt
import glob

from pyspark.sql import functions as F

from phonelake.plans import ingest as ingest_module
from phonelake.plans.exports import with_part, write_cleaned_csv
from phonelake.plans.ingest import LoadOptions, ingest
from phonelake.plans.store import Store, batch_schema
from tests.landing_builder import CHAT_HEADER, EXAMPLE_CHATS, at, build_landing

D = dt.datetime


def example_landing(spark, twice=False):
    files = [(1, "landing/b/d/chats.csv", CHAT_HEADER, at(10), "chat_rows", EXAMPLE_CHATS)]
    if twice:
        files.append((2, "landing/b/d/chats.csv", CHAT_HEADER, at(11), "chat_rows", EXAMPLE_CHATS))
    return build_landing(spark, files)


def test_second_copy_loads_again(spark, scratch):
    store = Store(spark, f"{scratch}/store")
    ingest(example_landing(spark, twice=True), store)
    assert store.table("chat_messages").count() == 12
    assert store.table("contacts").count() == 4
    again = ingest(example_landing(spark, twice=True), store)
    assert again.count() == 2
    assert store.table("chat_messages").count() == 12


def mixed_landing(spark):
    sms_header = ["SMS Type", "Time", "From To", "Text", "Location", "Name", "Email Id"]
    call_header = ["Call Type", "Time", "From To", "Duration (Sec)", "Location"]
    contact_header = ["Name", "Phone Number", "Email Id", "Last Contacted"]
    return build_landing(
        spark,
        [
            (10, "l/b/d/contacts.csv", contact_header, at(1), "contact_rows",
             [("Ann", "555", None, "Jan 2, 1:00 PM"), ("Ann", "556", None, None), ("NA", "1", None, None),
              ("Ann", "555", None, "Jan 2, 1:00 PM")]),
            (11, "l/b/d/places.csv", ["Location Text"], at(1), "location_rows", [("Home",), ("home",), ("Home",)]),
            (12, "l/b/d/sms.csv", sms_header, at(2), "sms_rows",
             [("sent", "Jan 3, 1:00 PM", "555", "hi", "Home", "Ann", "a@x"),
              ("received", "Jan 3, 1:05 PM", "777", "yo", "Park", "Zed", "z@x"),
              ("received", "Jan 3, 1:06 PM", "778", "yo2", "Park", "Zed", "z2@x"),
              ("received", "Jan 3, 1:07 PM", "779", "x", None, None, None)]),
            (13, "l/b/d/calls.csv", call_header, at(3), "call_rows",
             [("incoming", "Jan 4, 2:00 PM", "Zed", "45 Sec", "  "), ("incoming", "Jan 4, 2:00 PM", "Zed", "45s", "\t"),
              ("missed", "Jan 4, 3:00 PM", "888", None, "Park")]),
            (14, "l/b/d/notes.txt", CHAT_HEADER, at(3), None, []),
            (15, "l/b/d/odd.csv", ["Foo", "Bar"], at(3), None, []),
            (16, "l/b/d/empty.csv", CHAT_HEADER, at(4), "chat_rows", []),
        ],
    )


def test_mixed_folder(spark, scratch):
    store = Store(spark, f"{scratch}/store")
    report = {r.file_id: r for r in ingest(mixed_landing(spark), store).collect()}
    assert (report[10].rows_in, report[10].duplicates, report[10].rejected, report[10].rows_out) == (4, 1, 1, 2)
    assert report[14].status == "refused" and report[15].status == "unrouted" and report[16].status == "loaded"
    assert report[13].duplicates == 1 and report[16].rows_in == 0
    contacts = {r.contact_id: (r.name, r.phone_number, r.email_id) for r in store.table("contacts").collect()}
    # Names already stored are matched (lowest id); Zed is created from its first row only.
    assert contacts == {1: ("Ann", "555", None), 2: ("Ann", "556", None), 3: ("Zed", "777", "z@x"), 4: ("888", "888", "888")}
    sms = store.table("sms_messages").orderBy("sms_id").collect()
    assert [r.contact_id for r in sms] == [1, 3, 3, None]
    locations = {r.location_id: r.location_text for r in store.table("locations").collect()}
    assert locations == {1: "Home", 2: "home", 3: "Park", 4: ""}
    assert [r.location_id for r in sms] == [1, 3, 3, None]
    calls = store.table("calls").orderBy("call_id").collect()
    assert [(r.duration, r.location_id, r.contact_id) for r in calls] == [(45, 4, 3), (0, 3, 4)]
    quarantine = store.quarantine().collect()
    assert [r.phone_number for r in quarantine] == ["1"]


def test_resume_equals_uninterrupted(spark, scratch):
    full = Store(spark, f"{scratch}/full")
    ingest(mixed_landing(spark), full)
    resumed = Store(spark, f"{scratch}/resumed")
    ingest(mixed_landing(spark), resumed, tables=("contacts", "locations", "installedapps", "keylogs"))
    # A step stopped half way leaves staged batches that no commit names.
    w = resumed.begin("load:sms_messages")
    w.stage("contacts", resumed.provenance("contacts").limit(1).withColumn("origin", F.lit("x")))
    ingest(mixed_landing(spark), resumed)
    for table in ("contacts", "locations", "sms_messages", "calls"):
        a = sorted(tuple(r) for r in full.table(table).collect())
        b = sorted(tuple(r) for r in resumed.table(table).collect())
        assert a == b, table
    assert sorted(map(tuple, full.report().collect())) == sorted(map(tuple, resumed.report().collect()))


def test_incremental_continues_ids(spark, scratch):
    landing = example_landing(spark, twice=True)
    store = Store(spark, f"{scratch}/store")
    first = landing.files.where(F.col("received_at") < F.lit("2024-01-11").cast("timestamp_ntz"))
    ingest(landing.restrict(first), store)
    assert store.table("chat_messages").count() == 6
    ingest(landing, store)
    rows = store.table("chat_messages").orderBy("message_id").collect()
    assert [r.message_id for r in rows] == list(range(1, 13))
    assert [r.contact_id for r in rows[6:]] == [1, 2, 3, 3, 4, None]


def test_ids_do_not_depend_on_partitions(spark, scratch):
    spark.conf.set("spark.sql.shuffle.partitions", "1")
    try:
        one = Store(spark, f"{scratch}/one")
        ingest(mixed_landing(spark), one, LoadOptions())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    many = Store(spark, f"{scratch}/many")
    ingest(mixed_landing(spark).__class__(
        mixed_landing(spark).files.repartition(3),
        {k: v.repartition(5) for k, v in mixed_landing(spark).row_tables.items()},
    ), many)
    for table in ("contacts", "sms_messages", "calls", "locations"):
        assert sorted(map(tuple, one.table(table).collect())) == sorted(map(tuple, many.table(table).collect()))


def test_facts_are_numbered_with_only_what_is_stored(spark, scratch, monkeypatch):
    moved, numbered = [], ingest_module.numbered_rows
    monkeypatch.setattr(ingest_module, "numbered_rows", lambda df, *rest: moved.append(df.columns) or numbered(df, *rest))
    landing = build_landing(spark, [(1, "l/b/d/chats.csv", CHAT_HEADER, at(10), "chat_rows", EXAMPLE_CHATS)])
    ingest_module.ingest(landing, Store(spark, f"{scratch}/store"), tables=("chat_messages",))
    assert set(moved[-1]) <= {*batch_schema("chat_messages").names, *ingest_module.ARRIVAL}


def test_texts_are_shuffled_once(spark):
    landing = example_landing(spark)
    files = ingest_module.classify_files(landing.files)
    rows = ingest_module.prepared_rows(landing, files, "chat_messages", each_line_once=False).withColumn("time_dt", F.lit(None).cast("timestamp_ntz"))
    lines = rows.where("line_no > 2").select(*ingest_module.ARRIVAL, F.col("line_no").alias("message_id"), F.lit(1).cast("long").alias("contact_id"))
    kept = ingest_module.first_lines(rows, ["messenger", "time", "sender", "text"])
    assert "text" not in kept.columns and kept.count() == 6
    found = ingest_module.with_cells(lines.localCheckpoint(), rows.localCheckpoint(), "message_id", "chat_messages")
    assert [r.text for r in found.collect()] == ["hi Ann", "first", "second", "leap day", "no sender"]
    assert found._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[-1].count("Exchange rangepartitioning") == 1
    assert "hashpartitioning" not in found._jdf.queryExecution().executedPlan().toString()


def test_cells_are_cleaned_after_the_shuffle(spark):
    landing = example_landing(spark)
    files = ingest_module.classify_files(landing.files)
    rows = ingest_module.prepared_rows(landing, files, "chat_messages", each_line_once=False)
    lines = rows.where("line_no > 2").select(*ingest_module.ARRIVAL, F.col("line_no").alias("message_id")).localCheckpoint()
    found = ingest_module.stored_cells(landing, files, "chat_messages", lines, LoadOptions())
    after, before = found._jdf.queryExecution().sparkPlan().toString().split("rangepartitioning")[0], found._jdf.queryExecution().optimizedPlan().toString().split("RepartitionByExpression")[1]
    assert "trim" in after and "trim" not in before
    assert [r.text for r in found.collect()] == ["hi Ann", "first", "second", "leap day", "no sender"]


def test_a_file_in_two_parts_of_the_store_gets_one_csv(spark, scratch):
    texts = [("AppA", None, "Ann", f"text {k}") for k in range(40)]
    files = [(k, f"l/b/d/f{k}.csv", CHAT_HEADER, at(k), "chat_rows", texts) for k in (1, 2, 3)]
    store = Store(spark, f"{scratch}/store")
    ingest(build_landing(spark, files), store)
    rows = store.provenance("chat_messages").repartitionByRange(2, "message_id")
    rows.write.parquet(f"{scratch}/parts")
    stored = with_part(spark.read.parquet(f"{scratch}/parts"))
    write_cleaned_csv(stored, store.report().select("file_id", "path"), "chat_messages", f"{scratch}/csv", "x")
    assert stored.select("file_id", "__part").distinct().count() == 4
    written = glob.glob(f"{scratch}/csv/*/*/*.csv")
    assert len(written) == 3
    assert all([line.split(",")[4] for line in open(path).read().splitlines()[1:]] == [t[3] for t in texts] for path in written)
