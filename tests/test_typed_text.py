"""Key marks and the text rebuilt from keystroke logs, on made-up rows."""

from pyspark.sql import functions as F

from phonelake.plans.activity import apply_key_marks, typed_text

MARKED = {
    None: None,
    "": "",
    "ab[BKSP]c": "ac",
    "[BKSP][BKSP]x": "x",
    "a[ENTER][BKSP]b[TAB]c": "ab\tc",
    "\U0001f600[BKSP]z[bksp]": "z[bksp]",
    "[BKx[BKSP]SP]q": "[BKSP]q",
    "abc[BKSP][BKSP]": "a",
}


def test_key_marks(spark):
    rows = spark.createDataFrame([(k,) for k in MARKED], "text string").select("text", apply_key_marks(F.col("text")).alias("typed"))
    assert {r.text: r.typed for r in rows.collect()} == MARKED


def test_rows_join_in_order_and_repeats_count_once(spark):
    schema = "id long, application string, time string, time_dt timestamp_ntz, text string"
    first = spark.createDataFrame([(2, "a", "t", None, "second"), (1, "a", "t", None, "first"), (3, "b", "t", None, None)], schema)
    second = spark.createDataFrame([(1, "a", "t", None, "first"), (0, "a", "u", None, "third")], schema)
    found = {r.application: (r.entries, r.text) for r in typed_text([first, second]).collect()}
    assert found == {"a": (3, "first\nsecond\nthird"), "b": (1, None)}
