"""The core operators against plain Python on small made-up rows, including skewed ones."""

import random

from pyspark.sql import functions as F

from phonelake.operators.dedupe import first_of_repeats
from phonelake.operators.keys import numbered, with_consecutive_ids
from phonelake.operators.resolve import resolve_keys


def test_consecutive_ids_follow_the_order(spark):
    rng = random.Random(7)
    # One hot key holds most rows; ties on the first column are broken by the second.
    rows = [(rng.choice(["hot"] * 8 + ["a", "b", None]), i) for i in range(500)]
    rng.shuffle(rows)
    for parts in (1, 3, 8):
        df = spark.createDataFrame(rows, "k string, i long").repartition(parts)
        got, last = numbered(df, [F.col("k").asc_nulls_first(), F.col("i").desc()], "id", start=10)
        expected = sorted(rows, key=lambda r: ((r[0] is not None), r[0] or "", -r[1]))
        assert sorted((r.id, r.k, r.i) for r in got.collect()) == [(10 + n + 1, k, i) for n, (k, i) in enumerate(expected)]
        assert last == 510


def test_consecutive_ids_of_nothing(spark):
    df = spark.createDataFrame([], "k string")
    got, last = numbered(df, [F.col("k")], "id", start=4)
    assert got.count() == 0 and last == 4
    assert with_consecutive_ids(df, [F.col("k")], "id").columns == ["k", "id"]


def test_first_of_repeats_keeps_lowest_line(spark):
    rows = [
        (1, 3, "a", None, "x"),
        (1, 1, "a", None, "y"),
        (1, 2, "a", "b", "z"),
        (2, 5, "a", None, "w"),
        (1, 4, "a", None, "v"),
    ]
    df = spark.createDataFrame(rows, "file_id long, line_no long, c1 string, c2 string, extra string")
    got = sorted(tuple(r) for r in first_of_repeats(df, ["c1", "c2"]).collect())
    assert got == [(1, 1, "a", None, "y"), (1, 2, "a", "b", "z"), (2, 5, "a", None, "w")]


def test_resolve_keys_matches_lowest_and_creates_in_order(spark):
    dim = spark.createDataFrame([(3, "Ann"), (9, "Ann"), (4, "Bo")], "contact_id long, name string")
    facts = spark.createDataFrame(
        [(1, 2, "Cy", "p1"), (1, 1, "ann", "p2"), (1, 3, "Ann", "p3"), (0, 9, "Cy", "p4"), (1, 4, None, "p5")],
        "file_id long, line_no long, who string, phone string",
    )
    keys, created, last = resolve_keys(
        facts, "who", ["file_id", "line_no"], dim, "name", "contact_id", 9, {"phone_number": F.col("phone")}
    )
    assert sorted(tuple(r) for r in keys.collect()) == [("Ann", 3, False), ("Cy", 10, True), ("ann", 11, True)]
    assert sorted(tuple(r) for r in created.collect()) == [(10, "Cy", "p4"), (11, "ann", "p2")]
    assert last == 11
