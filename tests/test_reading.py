"""Reading a store by index, page and SQL, and filling it from two loads at once. All rows are made up."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from phonelake.plans import listings
from phonelake.plans.devices import chat_places, messages_during_calls
from phonelake.plans.ingest import ingest
from phonelake.plans.pages import publish_pages, read_page
from phonelake.plans.store import Store, StoreConflict
from phonelake.session import create_once
from tests.landing_builder import CHAT_HEADER, EXAMPLE_CHATS, at, build_landing

SMS = ["SMS Type", "Time", "From To", "Text", "Location"]
CALLS = ["Call Type", "Time", "From To", "Duration (Sec)", "Location"]
TEXTS = ["Hello there", "HELLO again", "50% off", "a_b", "back\\slash", "it's", "tab\tand\nline", "🙂🙂🙂 fine", "École", "no", ""]


def landing_of(spark):
    return build_landing(
        spark,
        [
            (1, "l/b/phone/chats.csv", CHAT_HEADER, at(20), "chat_rows", EXAMPLE_CHATS),
            (2, "l/b/phone/sms.csv", SMS, at(20), "sms_rows",
             [("sent", f"Jan {1 + k % 9}, 1:0{k % 10} PM", "Ann' OR '1'='1" if k % 2 else "Bo", text, "Home" if k % 3 else None) for k, text in enumerate(TEXTS)]),
            (3, "l/b/phone/calls.csv", CALLS, at(20), "call_rows",
             [("outgoing", "Jan 5, 3:08 PM", "Bo", "59 Sec", None), ("missed", "Jan 5, 3:00 PM", "Bo", "99999999999999999", "Work"), ("missed", None, "Bo", "7", "Bar"),
              ("incoming", "Jan 5, 3:07 PM", "Cy", "120", "Bar"), ("incoming", "Jan 5, 3:07 PM", "Di", "0", None)]),
            (4, "l/b/other/chats.csv", CHAT_HEADER, at(21), "chat_rows", EXAMPLE_CHATS[:3]),
        ],
    )


@pytest.fixture(scope="module")
def store(spark, tmp_path_factory):
    made = Store(spark, str(tmp_path_factory.mktemp("store")))
    ingest(landing_of(spark), made)
    return made


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_pages_join_to_the_whole_timeline(spark, store, scratch):
    tables = [store.table(t) for t in ("sms_messages", "chat_messages", "calls", "keylogs")]
    timeline = listings.unified_timeline(*tables)
    publish_pages(timeline, f"{scratch}/pages", 7)
    pages = [read_page(spark, f"{scratch}/pages", n).select(*timeline.columns) for n in (1, 2, 3, 4)]
    assert [p.count() for p in pages[:3]] == [7, 7, 7]
    assert sorted(r for p in pages for r in rows(p)) == sorted(rows(timeline))


def test_places_and_calls_around_messages(spark, store):
    files = landing_of(spark).files
    texts = {r.message_id: (r.text, r.time_dt) for r in store.table("chat_messages").collect()}
    places = {r.location_id: r.location_text for r in store.table("locations").collect()}
    found = {r.message_id: places.get(r.location_id) for r in chat_places(store, files).collect()}
    assert len(found) == len(texts)
    assert {texts[k][0]: p for k, p in found.items() if p} == {"hello": "Bar", "hi Ann": "Bar", "first": "Bar", "second": "Bar", "no sender": "Home"}
    calls = {r.call_id: r.from_to + str(r.duration) for r in store.table("calls").collect()}
    during = [(calls[r.call_id], r.source_table, r.seconds_in) for r in messages_during_calls(store, files).collect()]
    assert ("Cy120", "chat_messages", 0) in during and ("Cy120", "chat_messages", 120) not in during
    assert sum(name == "Bo99999999999999999" for name, *_ in during) == sum(t is not None and str(t) >= "1900-01-05 15:00" for _, t in texts.values() if t) - 2 + sum(
        str(r.time_dt) >= "1900-01-05 15:00" for r in store.table("sms_messages").collect()
    )
    assert not any(name == "Di0" for name, *_ in during)


def test_two_loads_fill_one_store(spark, scratch):
    landing = landing_of(spark)
    halves = [landing.restrict(landing.files.where(f"file_id % 2 = {k}")) for k in (0, 1)]
    with ThreadPoolExecutor(2) as pool:
        list(pool.map(lambda half: ingest(half, Store(spark, f"{scratch}/store")), halves))
    both = Store(spark, f"{scratch}/store")
    for table in ("contacts", "locations", "sms_messages", "chat_messages", "calls"):
        ids = sorted(r[0] for r in both.table(table).collect())
        assert ids == list(range(1, len(ids) + 1))
    names = [r.name for r in both.table("contacts").collect()]
    assert len(names) == len(set(names))
    assert both.table("chat_messages").count() == 8


def test_a_step_that_another_writer_overtook_is_refused(spark, scratch):
    first, second = Store(spark, f"{scratch}/store"), Store(spark, f"{scratch}/store")
    contacts = spark.createDataFrame([(1, "Ann")], "location_id long, location_text string").selectExpr(
        "*", *[f"CAST(NULL AS {kind}) AS {name}" for name, kind in (("file_id", "long"), ("line_id", "long"), ("line_no", "long"), ("origin", "string"))]
    )
    steps = [s.begin("load:locations", shared=True) for s in (first, second)]
    for step in steps:
        step.stage("locations", contacts)
    steps[0].commit()
    with pytest.raises(StoreConflict):
        steps[1].commit()
    second.begin("other").commit()
    assert Store(spark, f"{scratch}/store").steps() == ["load:locations", "other"]
    assert create_once(spark, f"{scratch}/new/file", b"a") and not create_once(spark, f"{scratch}/new/file", b"b")


def test_an_empty_store_has_typed_tables(spark, scratch):
    assert Store(spark, f"{scratch}/none").table("sms_messages").dtypes[3] == ("time_dt", "timestamp_ntz")
