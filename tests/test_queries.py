"""Jobs without an exact reference statement, checked by brute force or by their bounds."""

import json
import math
import re

import pytest
from phonelake.plans.activity import chat_sessions, sms_reply_latency
from phonelake.plans.identity import identity_clusters


@pytest.fixture(scope="module")
def folder(data_dir):
    return f"{data_dir}/sf0.001"


def _idents(row):
    out = set()
    if row.name:
        out.add(row.name)
    if row.email_id:
        out.add(row.email_id.lower())
    for v in (row.name, row.phone_number, row.email_id):
        digits = re.sub(r"[^0-9]", "", v or "")
        if len(digits) >= 10:
            out.add(digits[-10:])
    return out - {""}


def brute_clusters(rows):
    parent = {r.contact_id: r.contact_id for r in rows}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    owner = {}
    for r in rows:
        for ident in _idents(r):
            if ident in owner:
                a, b = find(owner[ident]), find(r.contact_id)
                parent[max(a, b)] = min(a, b)
            else:
                owner[ident] = r.contact_id
    roots = {c: find(c) for c in parent}
    low = {}
    for c, root in roots.items():
        low[root] = min(low.get(root, c), c)
    sizes = {}
    for root in roots.values():
        sizes[root] = sizes.get(root, 0) + 1
    return {c: (low[roots[c]], sizes[roots[c]]) for c in parent}


def test_identity_chain(spark):
    # Made-up contacts linked in a chain a-b-c through phone digits and emails.
    rows = [
        (1, "Ann", "555-000-1111", None),
        (2, "Bo", "+1 5550001111", "bo@x.org"),
        (3, "Cy", None, "BO@x.org"),
        (4, "Dee", "", ""),
        (5, "Ann", None, None),
    ]
    df = spark.createDataFrame(rows, "contact_id long, name string, phone_number string, email_id string")
    got = {r.contact_id: (r.cluster_id, r.size) for r in identity_clusters(df).collect()}
    assert got == {1: (1, 4), 2: (1, 4), 3: (1, 4), 4: (4, 1), 5: (1, 4)}


def test_sessions_and_reply_latency_on_made_up_rows(spark):
    import datetime as dt

    d = dt.datetime
    chats = spark.createDataFrame(
        [
            (1, "Ann", d(1900, 1, 1, 10, 0)),
            (2, "Ann", d(1900, 1, 1, 10, 30)),
            (3, "Ann", d(1900, 1, 1, 10, 30)),
            (4, "Ann", d(1900, 1, 1, 11, 1)),
            (5, "Ann", None),
            (6, None, d(1900, 1, 1, 9, 0)),
        ],
        "message_id long, sender string, time_dt timestamp_ntz",
    )
    got = sorted(tuple(r) for r in chat_sessions(chats).collect())
    assert got == [("Ann", 1, d(1900, 1, 1, 10, 0), d(1900, 1, 1, 10, 30), 3), ("Ann", 2, d(1900, 1, 1, 11, 1), d(1900, 1, 1, 11, 1), 1)]
    sms = spark.createDataFrame(
        [
            (1, "received", "x", d(1900, 1, 1, 10, 0)),
            (2, "received", "x", d(1900, 1, 1, 10, 5)),
            (3, "sent", "x", d(1900, 1, 1, 10, 5)),
            (4, "received", "x", d(1900, 1, 1, 11, 0)),
            (5, "Sent", "x", d(1900, 1, 1, 12, 0)),
        ],
        "sms_id long, sms_type string, from_to string, time_dt timestamp_ntz",
    )
    r = sms_reply_latency(sms).first()
    assert (r.from_to, r.received, r.replied) == ("x", 3, 2)
    assert r.avg_minutes == pytest.approx(2.5)
