"""Grouping of stored contacts that are the same person.

Contacts are linked through identifiers: the name, the lower-cased email, and the last ten
ASCII digits of the name, phone number or email when the text has at least ten digits. Two
contacts sharing an identifier are linked; clusters are the connected groups. They are found
by min-label propagation over the contact-identifier graph: each round sends every contact's
label to its identifiers and back (two aggregations that Spark combines map-side, so an
identifier shared by a huge number of contacts is no hot spot), then lets every label jump to
its own label's label. Each round is checkpointed to the shared folder; rounds stop when no
label changes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _last_ten_digits(c: Column) -> Column:
    digits = F.regexp_replace(F.coalesce(c, F.lit("")), "[^0-9]", "")
    return F.when(F.length(digits) >= 10, F.substring(digits, -10, 10))


def identifiers(contacts: DataFrame) -> DataFrame:
    """contact_id, ident: every identifier of every contact (NULL and '' give none)."""
    ids = F.array(
        F.col("name"),
        F.lower(F.col("email_id")),
        _last_ten_digits(F.col("name")),
        _last_ten_digits(F.col("phone_number")),
        _last_ten_digits(F.col("email_id")),
    )
    return (
        contacts.select("contact_id", F.explode(ids).alias("ident"))
        .where(F.col("ident").isNotNull() & (F.col("ident") != ""))
        .distinct()
    )


def identity_clusters(contacts: DataFrame) -> DataFrame:
    """contact_id, cluster_id (lowest contact_id of its cluster), size."""
    edges = identifiers(contacts).checkpoint()
    labels = contacts.select("contact_id", F.col("contact_id").alias("label")).distinct().checkpoint()
    while True:
        per_ident = edges.join(labels, "contact_id").groupBy("ident").agg(F.min("label").alias("m"))
        reached = edges.join(per_ident, "ident").groupBy("contact_id").agg(F.min("m").alias("m"))
        step = labels.join(reached, "contact_id", "left").select(
            "contact_id", F.least("label", F.coalesce("m", "label")).alias("label")
        )
        parent = step.select(F.col("contact_id").alias("label"), F.col("label").alias("jump"))
        jumped = step.join(parent, "label", "left").select(
            "contact_id", F.least("label", F.coalesce("jump", "label")).alias("label")
        ).checkpoint()
        changed = jumped.join(labels.withColumnRenamed("label", "old"), "contact_id").where(
            F.col("label") != F.col("old")
        )
        labels = jumped
        if changed.isEmpty():
            break
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "label").select("contact_id", F.col("label").alias("cluster_id"), "size")
